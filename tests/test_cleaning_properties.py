"""The crawl cleaner against a plain-Python statement of the same rule, on generated lines."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from granary.operators import cleaning


def clean_by_rule(line: str) -> str | None:
    """The cleaning rule written directly: None for a rejected line."""
    fields = line.rstrip("\t").split("\t")
    if len(fields) < 9:
        return None
    head = fields[:3] + [fields[3].replace(" ", "")] + fields[4:9]
    out = "\t".join(head)
    if len(fields) > 9:
        out += "\t" + "&".join(fields[9:])
    return out


# Generated crawl-like fields: short words, spaces, '&', empty strings and odd characters.
FIELD = st.text(alphabet=st.sampled_from(list("ab Z09&-_ é😀")), max_size=6)
LINES = st.lists(FIELD, min_size=0, max_size=14).map(lambda fs: "\t".join(fs)) | st.just("")
TAILS = st.sampled_from(["", "\t", "\t\t", " "])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(LINES, TAILS), min_size=1, max_size=30))
def test_cleaner_matches_rule(spark, pairs):
    lines = [a + b for a, b in pairs]
    raw = spark.createDataFrame([("d", x) for x in lines], "crawl_day string, line string")
    got = sorted(r.line for r in cleaning.clean_lines(raw).collect())
    expected = sorted(c for c in map(clean_by_rule, lines) if c is not None)
    assert got == expected
    counts = cleaning.quality_counts(raw).first()
    assert counts.kept == len(expected) and counts.kept + counts.rejected == len(lines)
