import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from reachwise.llm.merkle import (
    find_changed_paragraphs,
    find_edited_range,
    fingerprint,
    tree_similarity,
)
from tests.helpers import collect_by_key, frame, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

PARAGRAPHS = [
    f"{generate_text(seed % 7, 3)}, {generate_text(seed, 8)}." for seed in range(60)
]
CLAUSE_PATTERN = r"[^.,。，\n]*[.,。，\n]+ ?"


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_into_clauses(*paragraphs: str) -> list[str]:
    return [
        clause
        for line in paragraphs
        for clause in re.findall(CLAUSE_PATTERN, line + "\n")
    ]


def root_of(text: str | None) -> str:
    sections = [[]]
    for paragraph in (text or "").split("\n"):
        leaves = ",".join(
            f"{sha256_hex('c' + clause)}{len(clause)}"
            for clause in split_into_clauses(paragraph)
        )
        sections[-1].append(f"{sha256_hex('p' + leaves)}{len(paragraph) + 1}")
        if not paragraph or sections[-1][-1][0] in "01":
            sections.append([])
    return sha256_hex(
        "r"
        + ",".join(sha256_hex("s" + ",".join(leaves)) for leaves in sections if leaves)
    )


def test_root_hashes_match_reference_implementation(spark):
    many_lines = "\n".join(map(str, range(100_000)))
    texts = [
        *EDGE_CASE_TEXTS,
        "\n",
        "a\n",
        "a\n\nb",
        "a\nb",
        "\n".join(PARAGRAPHS),
        many_lines,
    ]
    texts += ["a. ", "a. b", "a.  b", ". . ", "一。二，😀"]
    trees = fingerprint(with_conflicting_columns(documents(spark, texts), "tree"))
    assert "Python" not in get_physical_plan(trees)
    rows = collect_by_key(trees.select("doc_id", "tree.root"), "doc_id")
    assert [rows[doc_id].root for doc_id in range(len(texts))] == list(
        map(root_of, texts)
    )
    assert len(set(map(root_of, texts))) == len({text or "" for text in texts})


def test_similarity_and_edited_ranges_match_reference_implementation(spark):
    rng = random.Random(3)
    pairs = [(["a"], ["a"]), (["a"], ["a", "a"]), ([""], ["b"])]
    for _ in range(80):
        old = rng.choices([*PARAGRAPHS, "", ""], k=rng.randint(1, 50))
        new, pos = list(old), rng.randint(0, len(old))
        new[pos : pos + rng.randint(0, 9)] = rng.choices(
            PARAGRAPHS, k=rng.randint(0, 3)
        )
        pairs.append((old, new or [""]))
    texts = frame(
        spark, "old string, new string", [tuple(map("\n".join, pair)) for pair in pairs]
    )
    trees = fingerprint(fingerprint(texts, "old", "old"), "new", "new")
    result = trees.select(
        tree_similarity(F.col("old"), F.col("new")),
        find_edited_range(trees.old, trees.new),
    )
    for (old, new), (similarity, edited_range) in zip(
        pairs, result.collect(), strict=True
    ):
        old_clauses, new_clauses = set(split_into_clauses(*old)), set(
            split_into_clauses(*new)
        )
        shared_len, old_len, new_len = (
            sum(map(len, clauses))
            for clauses in (old_clauses & new_clauses, old_clauses, new_clauses)
        )
        assert similarity == pytest.approx(2 * shared_len / (old_len + new_len))
        start = len(os.path.commonprefix([old, new]))
        suffix_len = len(os.path.commonprefix([old[start:][::-1], new[start:][::-1]]))
        assert edited_range == (
            None
            if old == new
            else (start, len(old) - suffix_len, len(new) - suffix_len)
        )


def test_edited_paragraph_has_partial_similarity_to_original(spark):
    texts = frame(
        spark, "old string, new string", [("One. Two, three.", "One. Two, seven.")]
    )
    trees = fingerprint(fingerprint(texts, "old", "old"), "new", "new")
    assert trees.select(tree_similarity(trees.old, trees.new)).first()[
        0
    ] == pytest.approx(10 / 17)


def test_finds_changed_paragraphs_between_snapshots(spark):
    edited = [*PARAGRAPHS[:10], "inserted", *PARAGRAPHS[10:40], *PARAGRAPHS[41:]]
    old = fingerprint(
        documents(spark, ["\n".join(PARAGRAPHS), "same", "same"], [1, None, None])
    )
    new = fingerprint(documents(spark, ["\n".join(edited), "same", None], [1, None, 2]))
    changes = sorted(find_changed_paragraphs(old, new).collect())
    expected = [(1, "added", 8), (1, "removed", len(PARAGRAPHS[40])), (2, "added", 0)]
    assert [(row.doc_id, row.change, row.n_chars) for row in changes] == expected
    sections = new.filter("doc_id = 1").first().tree.sections
    inserted = sections[changes[0].section].paragraphs[changes[0].paragraph]
    assert inserted.leaves == [sha256_hex("cinserted\n") + "9"]


def test_empty_input_returns_no_rows(spark):
    trees = fingerprint(documents(spark, []))
    assert trees.collect() == [] == find_changed_paragraphs(trees, trees).collect()
