"""The distributed CSV parse against a sequential parse, on random quote-heavy files."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lotlens.sources.raw_csv import parse_drops
from tests.test_ingest import sequential_records

# Made-up CSV text: fields of letters, commas, quotes (doubled or stray) and line breaks.
FILE_TEXT = st.text(alphabet='ab,"\n', min_size=0, max_size=60)
FILES = st.lists(FILE_TEXT, min_size=1, max_size=4)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(FILES, st.sampled_from([1, 2, 3, 8192]))
def test_parse_matches_sequential(spark, files, block):
    rows = []
    for file_id, text in enumerate(files):
        lines = text.split("\n")
        if text.endswith("\n"):
            lines = lines[:-1]
        rows += [(file_id, i + 1, line + ("\r" if file_id % 2 else "")) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_id long, line_no int, line string")
    got = {}
    for r in parse_drops(df, block).collect():
        got.setdefault(r["file_id"], {})[r["record_no"]] = (list(r["fields"]), r["bad_quote"])
    for file_id, text in enumerate(files):
        joined = "\n".join(line for _, _, line in
                           [(f, n, l[:-1] if l.endswith("\r") else l) for f, n, l in rows if f == file_id])
        want = sequential_records(joined)
        have = got.get(file_id, {})
        assert [have[k] for k in sorted(have)] == want, (text, block)
