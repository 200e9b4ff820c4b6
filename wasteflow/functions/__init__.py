"""Column-level helpers: byte layouts, JSON text and distributed scans."""
