"""Document fingerprints as Merkle trees over paragraphs and sections, in SQL functions only.

A paragraph is a line. A section ends with an empty line, or with a paragraph that its own digest
picks, one in eight. Such boundaries depend on no other paragraph, so an insertion changes only the
section it falls into. The leaves are a paragraph's clauses, so an edited paragraph still resembles
its old self. Each level hashes the level below with SHA-256 under its own prefix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.llm.documents import bind_once, normalize_text

_DIGEST_LENGTH = 64
# Up to and with the next stops, commas and similar marks of any script, or the line break.
_CLAUSE_PATTERN = r"[^\p{Po}\n]*+[\p{Po}\n]++ ?"


def build_merkle_tree(text: Column) -> Column:
    """The tree of a text: its ``root`` and ``sections``, their ``paragraphs``, their ``leaves``.

    Sections and paragraphs have a ``digest``. That of a paragraph, like a leaf, is followed by its
    length in characters, line break included. Roots are equal exactly when the texts are. A null
    text has the tree of the empty text.
    """
    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), _build_paragraph_node
    )

    def tree(sections: Column) -> Column:
        root = _digest("r", F.array_join(sections.digest, ","))
        return F.struct(root.alias("root"), sections.alias("sections"))

    return bind_once(bind_once(paragraphs, _build_section_nodes), tree)


def fingerprint(
    docs: DataFrame, text_col: str = "text", tree_col: str = "tree"
) -> DataFrame:
    """Add each whole text's Merkle tree as ``tree_col``, without a shuffle or Python.

    Null and empty texts have the same tree, of one empty paragraph. The work is linear in the
    length of a text. Every row is kept, repeated or not, and a column named ``tree_col`` is
    replaced.
    """
    return docs.withColumn(tree_col, build_merkle_tree(normalize_text(text_col)))


def tree_similarity(left: Column, right: Column) -> Column:
    """From 0 to 1, the share of two trees' characters that lie in clauses that both have.

    Equal roots give 1 at once. Order is ignored, and a repeated clause counts once.
    """
    own, other = (
        F.flatten(F.flatten(tree.sections.paragraphs).leaves) for tree in (left, right)
    )
    n_either = _count_characters(F.array_union(own, other))
    share = bind_once(
        _count_characters(F.array_intersect(own, other)),
        lambda n: 2 * n / (n + n_either),
    )
    return F.when(left.root == right.root, 1.0).otherwise(share)


def find_edited_range(old: Column, new: Column) -> Column:
    """Where two trees differ, or null if their roots are equal.

    Paragraphs ``start`` up to ``old_end`` were replaced by those from ``start`` up to ``new_end``,
    counted from 0 with exclusive ends. From either end of the text, equal sections are passed by
    their digests and only the first differing one is opened.
    """
    n_old = _count_paragraphs(old.sections)
    n_new = _count_paragraphs(new.sections)

    def located(start: Column) -> Column:
        tail = _count_common_prefix_paragraphs(
            F.reverse(old.sections), F.reverse(new.sections), F.reverse
        )
        return bind_once(
            F.least(tail, n_old - start, n_new - start),
            lambda kept: F.struct(
                start.alias("start"),
                (n_old - kept).alias("old_end"),
                (n_new - kept).alias("new_end"),
            ),
        )

    head = _count_common_prefix_paragraphs(
        old.sections, new.sections, lambda digests: digests
    )
    return F.when(old.root != new.root, bind_once(head, located))


def find_changed_paragraphs(
    old: DataFrame, new: DataFrame, id_col: str = "doc_id", tree_col: str = "tree"
) -> DataFrame:
    """Every paragraph that only one of two fingerprinted snapshots has under a document's id.

    Returns the id, ``change`` (``removed`` or ``added``), the zero-based ``section`` and
    ``paragraph`` within it, and ``n_chars``. Each level drops the branches whose digests both sides
    have before the next is opened. Paragraphs that merely moved are not listed. Rows with the same
    id, or with none, count as one document, and repeated rows count once.
    """

    def unmatched(sides: list[DataFrame], digest: str) -> list[DataFrame]:
        key = F.struct("id", F.col(digest).alias("digest"))
        keyed = [side.withColumn("key", key) for side in sides]
        return [
            own.join(other.select("key").distinct(), "key", "left_anti")
            for own, other in zip(keyed, reversed(keyed))
        ]

    columns = (F.col(id_col).alias("id"), F.col(tree_col).alias("tree"))
    trees = unmatched(
        [snapshot.select(*columns) for snapshot in (old, new)], "tree.root"
    )
    by_section = F.posexplode("tree.sections").alias("section", "branch")
    sections = unmatched(
        [side.select("id", by_section) for side in trees], "branch.digest"
    )
    by_paragraph = F.posexplode("branch.paragraphs.digest").alias("paragraph", "digest")
    paragraphs = [side.select("id", "section", by_paragraph) for side in sections]
    removed, added = unmatched(paragraphs, "digest")
    changes = removed.withColumn("change", F.lit("removed")).unionByName(
        added.withColumn("change", F.lit("added"))
    )
    n_chars = (_parse_text_length(F.col("digest")) - 1).alias("n_chars")
    return changes.select(
        F.col("id").alias(id_col), "change", "section", "paragraph", n_chars
    ).distinct()


def _digest(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(level), content), 256)


def _build_paragraph_node(line: Column) -> Column:
    def branch(leaves: Column) -> Column:
        digest = F.concat(_digest("p", F.array_join(leaves, ",")), F.length(line) + 1)
        return F.struct(digest.alias("digest"), leaves.alias("leaves"))

    clauses = F.regexp_extract_all(
        F.concat(line, F.lit("\n")), F.lit(_CLAUSE_PATTERN), 0
    )
    return bind_once(
        F.transform(clauses, lambda c: F.concat(_digest("c", c), F.length(c))), branch
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def end_after(digest: Column, index: Column) -> Column:
        closes = (
            (_parse_text_length(digest) == 1)
            | (digest < "2")
            | (index + 1 == F.size(paragraphs))
        )
        return F.when(closes, index + 1)

    def section(own: Column) -> Column:
        digest = _digest("s", F.array_join(own.digest, ","))
        return F.struct(digest.alias("digest"), own.alias("paragraphs"))

    def cut_at(ends: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.size(ends) - 1))
        parts = F.zip_with(
            starts, ends, lambda at, end: F.slice(paragraphs, at + 1, end - at)
        )
        return F.transform(parts, section)

    return bind_once(F.array_compact(F.transform(paragraphs.digest, end_after)), cut_at)


def _parse_text_length(digest: Column) -> Column:
    return F.substring(digest, _DIGEST_LENGTH + 1, 10).cast("long")


def _count_characters(leaves: Column) -> Column:
    return F.aggregate(
        leaves,
        F.lit(0).cast("long"),
        lambda total, leaf: total + _parse_text_length(leaf),
    )


def _count_paragraphs(sections: Column) -> Column:
    return F.aggregate(
        sections, F.lit(0), lambda total, own: total + F.size(own.paragraphs)
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """How many leading elements two arrays share."""
    equal = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return (F.array_position(F.array_append(equal, False), False) - 1).cast("int")


def _count_common_prefix_paragraphs(left: Column, right: Column, in_order) -> Column:
    """How many leading paragraphs two lists of sections share."""

    def count(n_equal: Column) -> Column:
        opened = (
            in_order(F.get(side, n_equal).paragraphs.digest) for side in (left, right)
        )
        within = F.coalesce(_common_prefix_length(*opened), F.lit(0))
        return _count_paragraphs(F.slice(left, 1, n_equal)) + within

    return bind_once(_common_prefix_length(left.digest, right.digest), count)
