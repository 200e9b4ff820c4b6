import random

from wasteflow.llm.line_dedup import remove_repeated_chunks


def test_a_shared_passage_stays_only_in_the_first_document(table):
    rng = random.Random(2)
    line = lambda: " ".join(str(rng.random()) for _ in range(5))
    shared = [line() for _ in range(30)]
    docs = [(i, "\n".join([line() for _ in range(i)] + shared + [line()]), "x") for i in range(1, 8)]
    alone = (20, "\n".join(line() for _ in range(50)), None)
    twice = (21, "\n".join([shared[3], line(), shared[3]]), "y")
    got = {r.doc_id: r for r in remove_repeated_chunks(table([*docs, alone, twice], "doc_id long, text string, key string")).collect()}
    assert got[1].text == docs[0][1] and got[20] == alone and got[21] == twice
    for i, text, key in docs[1:]:
        left = got[i].text.split("\n")
        own = [x for x in text.split("\n") if x not in shared]
        assert left == own and got[i].key == key


def test_every_repeated_group_goes_however_short(table):
    texts = ["a\nb\nc\nd", "x\na\nb\ny", "c\nd", "b\nz\nd", "q\nq\nq", "r\nr\nr\nr\nr", "b\nc\nz"]
    got = remove_repeated_chunks(table(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.text for r in sorted(got)] == ["a\nb\nc\nd", "x\ny", "", "b\nz\nd", "q\nq\nq", "r\nr", "z"]


def test_one_of_several_equal_rows_stays_whole(table):
    rows = [(None, "a\nb\nc", 1), (None, "a\nb\nc", 2), (4, "d\ne", 3), (4, "d\ne", 4), (4, "d\ne", 5)]
    got = remove_repeated_chunks(table(rows, "doc_id long, text string, n int")).collect()
    assert sorted(r.text for r in got) == ["", "", "", "a\nb\nc", "d\ne"] and {r.n for r in got} == {1, 2, 3, 4, 5}


def test_defined_results_for_odd_rows(table):
    lines = "\n".join(f"line {i}" for i in range(40))
    rows = [(1, None), (2, ""), (3, "\n\n\n\n"), (4, "\n\n\n\n"), (5, lines), (6, lines), (6, lines), (None, lines), (None, "only")]
    got = remove_repeated_chunks(table(rows, "doc_id long, text string")).collect()
    by_id = {}
    for r in got:
        by_id.setdefault(r.doc_id, []).append(r.text)
    assert by_id[1] == [None] and by_id[2] == [""] and by_id[3] == by_id[4] == ["\n\n\n\n"] and by_id[5] == [lines]
    assert len(by_id[6]) == 2 and len(set(by_id[6])) == 1 and len(by_id[6][0]) < len(lines) / 2
    assert sorted(by_id[None])[-1] == "only" and len(by_id[None]) == 2


def test_different_texts_without_an_id_or_with_the_same_keep_their_own_lines(table):
    lines = lambda name: "\n".join(f"{name} {i}" for i in range(40))
    rows = [(1, lines("shared")), (None, lines("shared")), (None, lines("own")), (None, lines("other")), (7, lines("shared")), (7, lines("seven"))]
    got = {r.text for r in remove_repeated_chunks(table(rows, "doc_id long, text string")).collect()}
    assert {lines("shared"), lines("own"), lines("other"), lines("seven")} <= got


def test_empty_table(table):
    assert remove_repeated_chunks(table([], "doc_id long, text string, id int")).collect() == []
