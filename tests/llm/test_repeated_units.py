import re

from fairvalue.llm.repeated_units import remove_repeated_units


def brute_force(rows, least):
    seen, out = set(), []
    for key, text in sorted(rows, key=lambda r: r[0]):
        kept, at, n = "", 0, 0
        for unit in re.finditer(r"\S[^\n]*?(?:[.!?](?=\s|$)|(?=\s*\n)|(?=\s*$))", text or ""):
            words = tuple(re.sub("[A-Z]", lambda m: m[0].lower(), unit[0]).split())
            before, after = text[:unit.start()].rpartition("\n")[2], text[unit.end():].partition("\n")[0]
            counts = not (before + after).strip() or len(words) >= least or len("".join(words)) >= 20
            if counts and words in seen:
                kept, at, n = kept + text[at:unit.start()], unit.end(), n + 1
            if counts:
                seen.add(words)
        out.append((key, n, None if text is None else kept + text[at:]))
    return out


def test_only_first_occurrences_stay(spark):
    rows = [(3, "A b c d.  E f g h\nA  B c D."), (1, "über a b c! x"), (2, "über A  b c! a b c d."), (4, None), (5, ""),
            (6, "x\nx\nx"), (7, "e f g h"), (8, "tail e f g h. a b c\nd."), (9, "a b c d. " * 500), (10, " \n ")]
    docs = spark.createDataFrame([(a, b, "?") for a, b in rows], "doc_id long, text string, removed string")
    got = remove_repeated_units(docs, 4).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_removed, r.text) for r in got] == brute_force(rows, 4)
    assert [(s.start, s.end, s.first_doc_id) for s in got[1].removed] == [(0, 13, 1)]
    assert remove_repeated_units(docs.limit(0)).count() == 0


def test_short_lines_and_lines_without_spaces_are_units(spark):
    line = "版权所有，未经许可不得转载。"
    rows = [(1, f"One. Yes. Two.\nAll rights reserved.\n{line}"), (2, f"Three. Yes. Four.\nall rights  reserved.\n{line}\nYes."),
            (3, "Yes.\nFive"), (4, "Unverhältnismäßigkeiten überall. Six"), (5, "Seven. Unverhältnismäßigkeiten überall. Eight")]
    got = remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_removed, r.text) for r in got] == brute_force(rows, 5)
    assert [r.text.split() for r in got[1:3]] == [["Three.", "Yes.", "Four.", "Yes."], ["Five"]]


def test_repeated_rows_are_treated_alike(spark):
    docs = spark.createDataFrame([(1, "a b c d e")] * 2 + [(2, "a b c d e")], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in remove_repeated_units(docs).collect()) == [
        (1, "a b c d e"), (1, "a b c d e"), (2, "")]
