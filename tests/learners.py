"""Fast learners with few dimensions and epochs, for tests that do not measure model quality."""

from __future__ import annotations
from tasteloom.models.taste import ArtistEmbeddingLearner, SongEmbeddingLearner
from tasteloom.models.word2vec import Word2Vec

FAST_SONG_TASTE = SongEmbeddingLearner(Word2Vec(size=4, epochs=1))
FAST_ARTIST_TASTE = ArtistEmbeddingLearner(
    Word2Vec(size=4, min_count=2, skip_gram=True, epochs=1)
)
