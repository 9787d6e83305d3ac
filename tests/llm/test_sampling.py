from collections import Counter

from reachwise.llm.sampling import sample_by_label


def test_respects_byte_limit_for_label_with_only_duplicates(spark):
    text = "if(id < 20000, repeat('same ', 20), sha2(string(id), 256)) AS text"
    df = spark.range(30_000).selectExpr("id < 20000 AS label", text)
    bytes_by_label = Counter()
    for label, text in sample_by_label(df, max_bytes=20_000).collect():
        bytes_by_label[label] += len(text)
    assert bytes_by_label[True] == 100 and 9_000 < bytes_by_label[False] <= 10_000
