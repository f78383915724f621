"""Embedding models that score a play by the affinity between its song or artist and the member's replay history."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tasteloom.models.word2vec import Word2Vec
from tasteloom.operators.pooling import (
    sums_to_means,
    count_replays,
    sum_vectors,
    with_affinity_score,
)
from tasteloom.operators.waves import process_in_batches
from tasteloom.session import materialize
from tasteloom.sources.store import Folder


@dataclass(frozen=True)
class MemberEmbeddingModel:
    """A fitted model with token embeddings ``(token, vec)`` and member embeddings ``(msno, vec, pooled)``."""

    vectors: DataFrame
    tastes: DataFrame
    token_column: str
    size: int
    divisor: int = 1

    def transform(
        self, plays: DataFrame, output_column: str = "score", flags: bool = False
    ) -> DataFrame:
        """Add the affinity score, which is 0 for an unknown member or token. ``flags`` also adds diagnostic columns."""
        scored_df = with_affinity_score(
            plays, self.token_column, self.tastes, self.vectors, self.size
        )
        flag_columns = ["known_member", "known_token", "pooled"] if flags else []
        return scored_df.select(
            *plays.columns,
            *flag_columns,
            (col("fit") / self.divisor).alias(output_column),
        )

    def save(self, folder: Folder) -> MemberEmbeddingModel:
        """Write the model to ``folder`` and return the reloaded model."""
        folder.table("token_vectors").write(self.vectors)
        metadata = {
            "token_column": self.token_column,
            "size": self.size,
            "divisor": self.divisor,
        }
        folder.table("member_vectors").write(self.tastes, metadata)
        return self.load(folder)

    @classmethod
    def load(cls, folder: Folder) -> MemberEmbeddingModel:
        member_table = folder.table("member_vectors")
        return cls(
            folder.table("token_vectors").read(),
            member_table.read(),
            **member_table.notes(),
        )


@dataclass(frozen=True)
class MemberEmbeddingLearner(ABC):
    """Learns token embeddings from members' play sequences, then pools them per member."""

    embedding: Word2Vec

    @abstractmethod
    def fit_vectors(self, plays: DataFrame, output: Folder | None = None) -> DataFrame:
        """Learn ``(token, occurrences, vec)`` from ``plays``, resuming from any checkpoint in ``output``."""

    @abstractmethod
    def pool(self, plays: DataFrame, vectors: DataFrame) -> MemberEmbeddingModel:
        """Build a model by pooling ``vectors`` over the replays in ``plays``. The vectors may be trained on other data."""

    def fit(
        self, plays: DataFrame, output: Folder | None = None
    ) -> MemberEmbeddingModel:
        # The vectors are trained in single precision, so the cast to float is lossless.
        vectors = materialize(
            self.fit_vectors(plays, output).withColumn(
                "vec", col("vec").cast("array<float>")
            )
        )
        member_vectors = process_in_batches(
            plays, "msno", lambda batch_df: self.pool(batch_df, vectors).tastes
        )
        return replace(self.pool(plays, vectors), tastes=member_vectors)


@dataclass(frozen=True)
class SongEmbeddingLearner(MemberEmbeddingLearner):
    """Learns song embeddings from all plays and mean-pools each member's replayed songs."""

    embedding: Word2Vec = Word2Vec(size=100, window=5, min_count=5)

    def fit_vectors(self, plays: DataFrame, output: Folder | None = None) -> DataFrame:
        return self.embedding.fit(plays, "song_id", output)

    def pool(self, plays: DataFrame, vectors: DataFrame) -> MemberEmbeddingModel:
        sums = sum_vectors(
            count_replays(plays, "song_id"), vectors, self.embedding.size
        )
        return MemberEmbeddingModel(
            vectors, sums_to_means(sums), "song_id", self.embedding.size
        )


@dataclass(frozen=True)
class ArtistEmbeddingLearner(MemberEmbeddingLearner):
    """Learns artist embeddings from replays and sum-pools them per member. Scores are divided by the embedding size."""

    embedding: Word2Vec = Word2Vec(
        size=30, window=10, min_count=2, skip_gram=True, negatives=18
    )

    def fit_vectors(self, plays: DataFrame, output: Folder | None = None) -> DataFrame:
        return self.embedding.fit(plays.filter("target = 1"), "artist_name", output)

    def pool(self, plays: DataFrame, vectors: DataFrame) -> MemberEmbeddingModel:
        sums = sum_vectors(
            count_replays(plays, "artist_name"), vectors, self.embedding.size
        )
        return MemberEmbeddingModel(
            vectors,
            sums,
            "artist_name",
            self.embedding.size,
            divisor=self.embedding.size,
        )
