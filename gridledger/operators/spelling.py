"""Find words at an edit distance of one without comparing all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def build_single_edit_edges(words: DataFrame) -> DataFrame:
    """Build ``(scope, word, other)`` edges between distinct ``(scope, word)`` rows in each scope.

    Two words are connected by a path if and only if a chain of single edits leads from one to the
    other. An edit is an insertion, deletion, substitution or transposition of adjacent characters.

    Each word's deletion and transposition variants are matched against ``words``. Words that differ
    only at the same position are all one edit apart, so each is linked only to the
    lexicographically smallest. A word therefore produces at most three edges per character.
    """
    variants = (
        words.filter("word != ''")
        .selectExpr("scope", "word", "explode(sequence(1, char_length(word))) AS spot")
        .selectExpr(
            "*",
            "overlay(word PLACING '' FROM spot FOR 1) AS rest",
            "overlay(word PLACING reverse(substr(word, spot, 2)) FROM spot) AS swapped",
        )
    )
    deletion_or_transposition_edges = variants.selectExpr(
        "scope", "word", "explode(array(rest, swapped)) AS other"
    ).join(words.selectExpr("scope", "word AS other"), ["scope", "other"], "semi")

    substitution_groups = variants.groupBy("scope", "spot", "rest").agg(
        expr("min(word) AS other"), expr("count(*) AS alike")
    )
    substitution_edges = variants.join(
        substitution_groups.filter("alike > 1"), ["scope", "spot", "rest"]
    )
    edges = substitution_edges.select("scope", "word", "other").unionByName(
        deletion_or_transposition_edges
    )
    return edges.filter("word != other")
