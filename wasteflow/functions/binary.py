"""Column expressions for reading and writing big-endian byte layouts.

Device payloads travel as upper-case hex text: every byte is two
characters, so byte ``i`` starts at character ``2 * i + 1`` (1-based, as
Spark's ``substring`` counts).  All readers here are plain Catalyst
expressions, so they stay inside whole-stage code generation; the few
higher-order functions (``transform`` / ``aggregate``) run over short,
length-checked arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wasteflow.functions.once import let


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def nbytes(hex_col) -> Column:
    """Number of bytes held by a hex string."""
    return F.floor(F.length(_c(hex_col)) / 2).cast("int")


def hex_slice(hex_col, offset, length) -> Column:
    """Hex text of ``length`` bytes starting at byte ``offset`` (0-based).

    Both arguments may be columns.  Reading past the end yields a shorter
    string, so callers check lengths before slicing.
    """
    off = offset if isinstance(offset, Column) else F.lit(offset)
    ln = length if isinstance(length, Column) else F.lit(length)
    return _c(hex_col).substr(off * 2 + 1, ln * 2)


def hex_tail(hex_col, offset) -> Column:
    """Hex text from byte ``offset`` (0-based) to the end."""
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return _c(hex_col).substr(off * 2 + 1, F.lit(1 << 30))


def u8(hex_col, offset) -> Column:
    """Unsigned byte at ``offset``."""
    return F.conv(hex_slice(hex_col, offset, 1), 16, 10).cast("int")


def i8(hex_col, offset) -> Column:
    """Signed byte at ``offset``."""
    return (u8(hex_col, offset).bitwiseXOR(F.lit(0x80))) - F.lit(0x80)


def u16(hex_col, offset) -> Column:
    """Unsigned big-endian 16-bit integer at ``offset``."""
    return F.conv(hex_slice(hex_col, offset, 2), 16, 10).cast("int")


def i16(hex_col, offset) -> Column:
    """Signed big-endian 16-bit integer at ``offset``."""
    return (u16(hex_col, offset).bitwiseXOR(F.lit(0x8000))) - F.lit(0x8000)


def int_hex(value, n_bytes: int) -> Column:
    """Two's-complement big-endian hex of ``value`` in ``n_bytes`` bytes.

    The value is masked first, so negative numbers wrap as a device
    expects and no narrowing cast can fail.
    """
    mask = (1 << (8 * n_bytes)) - 1
    v = _c(value).cast("bigint").bitwiseAND(F.lit(mask))
    return F.lpad(F.hex(v), 2 * n_bytes, "0")


def hex_to_utf8(hex_col) -> Column:
    """Decode hex bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(F.unhex(_c(hex_col)).cast("string"))


def ascii_hex(text) -> Column:
    """Upper-case hex of the UTF-8 bytes of a string."""
    return F.upper(F.hex(F.encode(_c(text), "UTF-8")))


def xor_hex(hex_col, start=0, length=None) -> Column:
    """XOR of the bytes of a hex string, from byte ``start`` for ``length`` bytes.

    Seven bytes are folded per step (56 bits fit a signed long), which
    cuts the interpreted loop seven-fold for frames of up to a kilobyte.
    """
    h = _c(hex_col)
    if length is None:
        seg = hex_tail(h, start)
    else:
        seg = hex_slice(h, start, length)
    return let(seg, _fold_xor)


def _fold_xor(seg: Column) -> Column:
    words = F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.length(seg) / 14).cast("int") - 1, F.lit(0))),
        lambda i: F.conv(F.rpad(seg.substr(i * 14 + 1, F.lit(14)), 14, "0"), 16, 10).cast("bigint"),
    )

    def one_byte(folded: Column) -> Column:
        """The seven bytes of the 56-bit word folded into one."""
        out = F.lit(0).cast("bigint")
        for k in range(7):
            out = out.bitwiseXOR(F.shiftright(folded, 8 * k).bitwiseAND(F.lit(0xFF)))
        return out.cast("int")

    folded = F.aggregate(words, F.lit(0).cast("bigint"), lambda acc, w: acc.bitwiseXOR(w), one_byte)
    return F.when(F.length(seg) == 0, F.lit(0)).otherwise(folded)


def sum_hex(hex_col) -> Column:
    """Sum of the bytes of a hex string, modulo 256."""
    return let(_c(hex_col), _sum_bytes)


def _sum_bytes(h: Column) -> Column:
    return F.aggregate(
        F.transform(
            F.sequence(F.lit(0), F.greatest(nbytes(h) - 1, F.lit(0))),
            lambda i: F.conv(h.substr(i * 2 + 1, F.lit(2)), 16, 10).cast("int"),
        ),
        F.lit(0),
        lambda acc, b: acc + F.coalesce(b, F.lit(0)),
    ) % 256


def strip_leading_zeros(text) -> Column:
    """Remove leading '0' characters; an all-zero id becomes ''."""
    return F.regexp_replace(_c(text), "^0+", "")


def is_hex(text) -> Column:
    """True for even-length hex text (upper or lower case)."""
    return _c(text).rlike("^([0-9A-Fa-f]{2})*$")


def iso_text(binary_col) -> Column:
    """Bytes as ISO-8859-1 text: one character per byte, so string
    functions (split, replace, length) work byte by byte without
    matching across byte boundaries as hex text would."""
    return F.decode(_c(binary_col), "ISO-8859-1")


def iso_hex(text_col) -> Column:
    """Upper-case hex of ISO-8859-1 text (the inverse of ``iso_text``)."""
    return F.upper(F.hex(F.encode(_c(text_col), "ISO-8859-1")))


def byte_array(hex_col) -> Column:
    """Unsigned bytes of a hex string as ``array<int>``.

    Decoders convert a payload's content once and then read fields as
    array elements, which keeps each field a tiny expression (and the
    generated code small) however many fields a decoder reads.
    """
    h = _c(hex_col)
    n = nbytes(h)
    text = iso_text(F.unhex(h.substr(F.lit(1), n * 2)))
    return F.when(n > 0, F.transform(F.split(text, ""), F.ascii)).otherwise(F.array().cast("array<int>"))


def _idx(offset) -> Column:
    return offset if isinstance(offset, Column) else F.lit(offset)


def at_u8(arr, offset) -> Column:
    """Unsigned byte ``offset`` of a byte array (null past the end)."""
    return F.get(_c(arr), _idx(offset))


def at_i8(arr, offset) -> Column:
    """Signed byte ``offset`` of a byte array."""
    return at_u8(arr, offset).bitwiseXOR(F.lit(0x80)) - F.lit(0x80)


def at_u16(arr, offset) -> Column:
    """Unsigned big-endian 16-bit integer at ``offset`` of a byte array."""
    o = _idx(offset)
    return at_u8(arr, o) * 256 + at_u8(arr, o + 1)


def at_i16(arr, offset) -> Column:
    """Signed big-endian 16-bit integer at ``offset`` of a byte array."""
    return at_u16(arr, offset).bitwiseXOR(F.lit(0x8000)) - F.lit(0x8000)


def bcd_hex(digits, n_bytes: int) -> Column:
    """BCD bytes (as hex) of a decimal id, left-padded with '0' to ``2 * n_bytes``
    digits; BCD hex text is the digits themselves."""
    return F.lpad(_c(digits), 2 * n_bytes, "0")


def jt808_escape(hex_col) -> Column:
    """JT/T 808 escaping of a frame's inner bytes: 7D -> 7D 01, then 7E -> 7D 02."""
    t = iso_text(F.unhex(_c(hex_col)))
    t = F.replace(t, F.lit("}"), F.lit("}\u0001"))
    t = F.replace(t, F.lit("~"), F.lit("}\u0002"))
    return iso_hex(t)


def jt808_unescape_text(text) -> Column:
    """Undo JT/T 808 escaping on ISO-8859-1 text: 7D 02 -> 7E, then 7D 01 -> 7D."""
    t = F.replace(_c(text), F.lit("}\u0002"), F.lit("~"))
    return F.replace(t, F.lit("}\u0001"), F.lit("}"))


def jt808_frame(cmd, terminal, serial, body_hex) -> Column:
    """A whole JT/T 808 frame as hex: 7E, escaped ``cmd props terminal serial
    body xor``, 7E.  ``props`` holds the body length; the terminal is 12 BCD
    digits; the XOR covers every byte before it."""
    body = _c(body_hex)
    inner = F.concat(int_hex(cmd, 2), int_hex(nbytes(body), 2), bcd_hex(terminal, 6),
                     int_hex(serial, 2), body)
    with_xor = let(inner, lambda b: F.concat(b, int_hex(xor_hex(b), 1)))
    return F.concat(F.lit("7E"), jt808_escape(with_xor), F.lit("7E"))


def gb32960_frame(cmd, flag, terminal, body_hex, enc: int = 1) -> Column:
    """A whole GB/T 32960 frame as hex: 23 23, cmd, flag, the terminal
    left-padded with '0' to 17 ASCII characters, the encryption byte, u16
    body length, body, and the XOR of every byte from offset 2."""
    body = _c(body_hex)
    head = F.concat(F.lit("2323"), int_hex(cmd, 1), int_hex(flag, 1),
                    ascii_hex(F.lpad(_c(terminal), 17, "0")), int_hex(F.lit(enc), 1),
                    int_hex(nbytes(body), 2), body)
    return let(head, lambda b: F.concat(b, int_hex(xor_hex(b, 2), 1)))
