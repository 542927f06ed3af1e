"""Stages of the corpus pipeline on made-up documents."""

from corpus_pipeline import keep_one_of_similar


def test_one_of_repeated_rows_stays(spark):
    copied, other, near = "one two three four five six", "a text that stands alone here", " ".join(map(str, range(60)))
    rows = [(1, copied, "a")] * 4 + [(None, other, "a")] * 3 + [(2, near, "b"), (2, near, "b"), (3, near + " more", "b")]
    empty = [(4, "", "a"), (4, "", "a"), (None, None, "a"), (None, None, "a")]
    docs = spark.createDataFrame(rows + empty, "doc_id bigint, text string, source string")
    got = keep_one_of_similar(spark, docs, "")
    assert got.columns == docs.columns
    want = [(1, copied, "a"), (None, other, "a"), (2, near, "b"), *empty]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
