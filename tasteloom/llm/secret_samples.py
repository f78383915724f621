"""Labelled training data for the secret scanner: ordinary identifiers and random keys. Uses only built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    format_string,
    get,
    left,
    length,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sha2,
    size,
    split,
    transform,
    translate,
    unhex,
    upper,
)

from tasteloom.functions.draws import DEFAULT_SEED, random_int, random_bits
from tasteloom.llm.inputs import read_corpus_table
from tasteloom.session import get_total_cores
from tasteloom.sources.store import Folder

SAMPLES_TABLE = "secret_samples"
NUM_SYNTHETIC_PHRASES = 20_000

# Words, abbreviations, acronyms and numbers that are common in source code.
CODE_WORDS = """
    abstract access add adapter array async attribute backend batch binary block box buffer build byte cache callback
    channel check class client column compile config connection context convert copy count create cursor data debug
    decode default delete device document element empty enable error event exception execute export factory field file
    filter find flag float format frame from function get global graph group handler hash header host image index input
    instance invalid item java job join key layout length level link list load lock manager map matrix max memory
    message method mixin model module name network node null object of offset option output package parse path policy
    pool process property proxy query queue range read request resource response result row schema scope server service
    set size socket source state stream string support symbol system table task test text thread time to token type
    unknown update upload user value vector version view widget window with worker wrapper write zero zone
""".split()
CODE_ACRONYMS = "AES API CPU CRC CSV DB GPU HTML HTTP ID IO JDBC JSON RPC RSA SHA SQL SSL TCP URL UTF UUID XML".split()
CODE_NUMBERS = "0 1 2 3 4 5 8 10 16 32 64 128 256 509 512 1024 2024 8601".split()


def load_training_samples(docs: DataFrame, data_dir: str) -> DataFrame:
    """Read ``secret_samples`` (``value``, ``is_random``) from ``data_dir``, falling back to ``generate_labelled_samples``."""
    if Folder(docs.sparkSession, str(data_dir)).holds(f"{SAMPLES_TABLE}.parquet"):
        return read_corpus_table(docs.sparkSession, data_dir, SAMPLES_TABLE)
    return generate_labelled_samples(docs)


def generate_labelled_samples(
    docs: DataFrame, max_docs: int = 256, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate training samples for a corpus that has none, even if it is empty or has no Latin-script words.

    Identifiers are built from source code vocabulary and from phrases in the full texts of ``max_docs`` sampled ids,
    so the model also learns the corpus's languages. Random strings are hash digests in common key alphabets.
    """
    sampled_ids = (
        docs.select("doc_id").orderBy(random_bits(seed, "doc_id")).limit(max_docs)
    )
    trigrams = regexp_extract_all(
        col("text").cast("string"), lit(r"\b(?:[A-Za-z]{1,24} ){3}"), 0
    )
    corpus_phrases = docs.join(broadcast(sampled_ids), "doc_id", "left_semi").select(
        explode(trigrams).alias("phrase")
    )
    words = [
        _random_choice(split(lit(" ".join(CODE_WORDS)), " "), seed + i, "id")
        for i in range(3)
    ]
    synthetic_phrases = docs.sparkSession.range(NUM_SYNTHETIC_PHRASES).select(
        concat_ws(" ", *words)
    )
    phrases = (
        corpus_phrases.union(synthetic_phrases)
        .repartition(get_total_cores(docs.sparkSession), "phrase")
        .distinct()
    )
    augmented = phrases.select(
        "phrase", explode(array(_augment_words(seed))).alias("words")
    )
    value_by_label = create_map(
        lit(False), _generate_identifier(seed), lit(True), _generate_random_key(seed)
    )
    return augmented.select(explode(value_by_label).alias("is_random", "value"))


def _augment_words(seed: int) -> Column:
    """Split ``phrase`` into words, and randomly replace some with acronyms, strip their vowels or append a number."""

    def augment_word(word: Column, index: Column) -> Column:
        def choose_from(values: list[str]) -> Column:
            return _random_choice(lit(values), seed + 1, "phrase", index)

        abbreviation = regexp_replace(word, r"\B[aeiou]", "")
        digits = left(
            random_int(10**8, seed, "phrase").cast("string"), length(word) - 2
        )
        variants = [
            choose_from(CODE_ACRONYMS),
            upper(left(abbreviation, lit(5))),
            abbreviation,
        ]
        suffixes = (
            [choose_from(CODE_NUMBERS)] * 3
            + [concat(lit(" "), digits)]
            + [lit("")] * 16
        )
        parts = array(*[word] * 9, *variants), array(*suffixes)
        return concat(
            *[
                _random_choice(choices, seed + 2 + i, "phrase", index)
                for i, choices in enumerate(parts)
            ]
        )

    return transform(split(lower(rtrim("phrase")), " "), augment_word)


def _generate_identifier(seed: int) -> Column:
    """Join ``words`` into an identifier using a randomly chosen naming convention."""
    space_separated = array_join("words", " ")
    capitalised = transform(
        "words", lambda word: overlay(word, upper(left(word, lit(1))), 1)
    )
    pascal_case = translate(array_join(capitalised, ""), " ", "")
    styles = [
        translate(space_separated, " ", separator)
        for separator in ("_", "_", "-", "/", "")
    ]
    styles += [
        upper(styles[0]),
        lower(format_string("_%s", styles[0])),
        format_string("__%s__", styles[0]),
    ]
    styles += [
        pascal_case,
        pascal_case,
        overlay(pascal_case, left(space_separated, lit(1)), 1),
    ]
    return _random_choice(array(*styles), seed + 4, "phrase")


def _generate_random_key(seed: int) -> Column:
    digest = sha2("phrase", 256)
    base64 = left(F.base64(unhex(digest)), lit(40))
    single_case_keys = [
        regexp_replace(base64, f"[^{letters}0-9]", "") for letters in ("A-Z", "a-z")
    ]
    encodings = [
        digest,
        base64,
        translate(base64, "+/", "-_"),
        translate(base64, "+/", ""),
        *single_case_keys,
    ]
    return _random_choice(array(*encodings), seed + 5, "phrase")


def _random_choice(choices: Column, seed: int, *keys: Column | str) -> Column:
    return get(choices, random_int(size(choices), seed, *keys).cast("int"))
