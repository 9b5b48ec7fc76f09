"""Stored post sentiment scores that are updated incrementally when the lexicon changes."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiloom.functions.numeric import total
from lexiloom.operators.joins import join_lookup
from lexiloom.operators.tokens import count_words
from lexiloom.runtime.filesystem import Location
from lexiloom.sources.tables import KeyedTable, Table


class StoredScores:
    """Maintains ``post_scores``, ``post_word_counts`` and ``score_lexicon`` (the lexicon revision used for scoring).

    The word counts show which posts contain a changed word and how often, so the text is only read once. Each lexicon
    revision is committed before its scores. If a run fails between the two writes, the next run first completes the
    pending score update.
    """

    def __init__(self, output: Location):
        self._scores = KeyedTable(output / "post_scores", ["id"], ["revision"])
        self._counts = Table(output / "post_word_counts")
        self._lexicon = Table(output / "score_lexicon")

    def ensure(
        self, load_posts: Callable[[], DataFrame], lexicon: DataFrame, fingerprint: str
    ) -> None:
        """Score posts with the initial lexicon, unless already done for this input fingerprint. Ids must be unique."""
        counts = self._counts.ensure(
            lambda: count_words(load_posts().select("id", "text"), keep_wordless=True),
            fingerprint,
        )
        if self._state().get("inputs") != fingerprint:
            self._record(
                lexicon.withColumn("previous", F.col("value")),
                {"inputs": fingerprint, "revision": 0},
            )
        self._catch_up(counts)

    def move_to(self, new_lexicon: DataFrame) -> None:
        """Replace the entire lexicon and rescore only the posts that contain a word whose value changed.

        A word missing from either lexicon has the value 0 in that lexicon. If no value changed, nothing is written.
        """
        self._catch_up(counts := self._counts.read())
        current_lexicon = self._lexicon.read().select(
            "word", F.col("value").alias("previous")
        )
        comparison = new_lexicon.join(current_lexicon, "word", "full").fillna(
            0, ["value", "previous"]
        )
        if not comparison.filter("value != previous").isEmpty():
            state = self._state()
            self._record(comparison, {**state, "revision": state["revision"] + 1})
            self._catch_up(counts)

    def changes(self) -> DataFrame:
        """Return each post's ``old_score``, ``new_score`` and ``changed_words`` for the latest lexicon update."""
        is_rescored = F.col("revision") == self._state()["revision"]
        return self._scores.read().select(
            "id",
            F.when(is_rescored, F.col("previous_score"))
            .otherwise(F.col("score"))
            .alias("old_score"),
            F.col("score").alias("new_score"),
            F.when(is_rescored, F.col("changed_words"))
            .otherwise(0)
            .alias("changed_words"),
        )

    def _state(self) -> dict:
        return json.loads(self._lexicon.made_from() or "{}")

    def _record(self, lexicon: DataFrame, state: dict) -> None:
        self._lexicon.replace(
            lexicon.select("word", "value", "previous"), json.dumps(state)
        )

    def _catch_up(self, counts: DataFrame) -> None:
        """Update the scores to match the committed lexicon revision if they are stale."""
        if self._scores.made_from() == (target_state := self._lexicon.made_from()):
            return
        lexicon = self._lexicon.read()
        revision = self._state()["revision"]
        word_count = F.col("n")
        if revision == 0:
            scores = (
                join_lookup(counts, lexicon, ["word"])
                .groupBy("id")
                .agg(total(word_count * F.col("value")).alias("score"))
            )
            zero_deltas = {"shift": F.lit(0), "changed_words": F.lit(0).cast("bigint")}
            self._scores.replace(
                _apply_score_deltas(scores.withColumns(zero_deltas), revision),
                target_state,
            )
            return
        affected_posts = join_lookup(
            counts, lexicon.filter("value != previous"), ["word"], "inner"
        ).groupBy("id")
        score_delta = F.sum(word_count * (F.col("value") - F.col("previous")))
        deltas = affected_posts.agg(
            score_delta.alias("shift"), F.count("*").alias("changed_words")
        )
        self._scores.upsert(
            _apply_score_deltas(
                self._scores.read().select("id", "score").join(deltas, "id"), revision
            ),
            target_state,
        )


def _apply_score_deltas(scores: DataFrame, revision: int) -> DataFrame:
    updated_scores = scores.select(
        "id", F.col("score") + F.col("shift"), "score", "changed_words", F.lit(revision)
    )
    return updated_scores.toDF(
        "id", "score", "previous_score", "changed_words", "revision"
    )
