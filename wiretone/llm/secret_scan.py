"""Detect credentials in text using known regex patterns and a model that tells random strings from identifiers."""

import random
import re
import string
from bisect import bisect_left
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    xxhash64,
)

from wiretone.llm.blocks import TextBlock, map_blocks
from wiretone.llm.frames import bounded_sample, with_struct_fields

# Maps each kind of secret to a regex, whose single group captures the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM_KIND = "random"

# Characters allowed in the tokens that the model scores. The space is the start-of-token marker.
ALPHABET = " " + string.ascii_letters + string.digits + "+/_-"
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# Alphabets commonly used to encode keys.
KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
)
# Common source code words, so that the model learns identifiers even if the corpus contains only prose.
CODE_WORDS = """
    abstract access account adapter address application array async backup balance buffer build button cache callback
    channel check child class client column command config connection context controller convert count create current
    customer data default delete directory display document element error event exception execute factory field file
    filter format function get group handler header helper image index input instance item java job json key layout
    length level limit list load manager map max message method model name network next node number object option order
    output parser path payment policy process provider proxy query queue read request response result service session
    set size source state stream string system table task test thread timeout type update user value view window write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of character transitions in random strings versus ordinary identifiers."""

    log_ratios: np.ndarray

    def score(self, token: str) -> float:
        """Return the log-likelihood ratio of a token over `ALPHABET`. A positive score suggests a random string."""
        char_codes = np.frombuffer(f" {token}".encode(), np.uint8)
        return float(self.log_ratios[char_codes[:-1], char_codes[1:]].sum())


def train_randomness_model(
    samples: DataFrame, smoothing: float = 0.05
) -> RandomnessModel:
    """Fit a character-level Markov chain to the `sample` column for each value of the `is_random` label.

    Transitions are counted over all rows, and only the aggregated counts are collected. Each chain is mixed with a
    uniform distribution of weight `smoothing`, so that a single unseen bigram cannot dominate a score. Rows with a null
    are ignored. If there are no rows, every token scores zero.
    """
    bigrams = regexp_extract_all(
        concat(lit(" "), "sample"), lit(f"(?=([{ALPHABET}]{TOKEN_CHARACTER}))")
    )
    transitions = samples.filter("is_random IS NOT NULL").select(
        "is_random", explode(bigrams).alias("pair")
    )
    counts = np.zeros((2, 128, 128))
    for is_random, bigram, count in (
        transitions.groupBy("is_random", "pair").count().collect()
    ):
        counts[int(is_random), ord(bigram[0]), ord(bigram[1])] = count
    transition_probs = (counts + 1 / len(ALPHABET)) / (
        counts.sum(axis=2, keepdims=True) + 1
    )
    identifier_log_probs, random_log_probs = np.log(
        (1 - smoothing) * transition_probs + smoothing / len(ALPHABET)
    )
    return RandomnessModel(random_log_probs - identifier_log_probs)


def generate_labelled_samples(
    docs: DataFrame,
    text_column: str = "text",
    max_documents: int = 1000,
    per_label: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Generate synthetic training data: random keys, and identifiers built from ordinary words.

    The vocabulary is `CODE_WORDS` plus up to `per_label` words sampled from at most `max_documents` documents, so that
    the model learns the languages of the corpus.
    """
    texts = bounded_sample(docs.select(col(text_column).alias("text")), max_documents)
    word_tokens = regexp_extract_all(
        "text", lit(r"(?<![\w+/-])[A-Za-z][a-z]{1,30}(?![\w+/-])"), 0
    )
    words = (
        texts.select(explode(word_tokens).alias("word"))
        .distinct()
        .orderBy(xxhash64("word"))
        .limit(per_label)
    )
    vocabularies = [
        CODE_WORDS,
        [row.word.lower() for row in words.collect()] or CODE_WORDS,
    ]
    rng = random.Random(seed)
    keys = [
        "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=32)) for _ in range(per_label)
    ]
    identifiers = [
        _random_identifier(rng, rng.choice(vocabularies)) for _ in range(per_label)
    ]
    rows = [(key, True) for key in keys] + [
        (identifier, False) for identifier in identifiers
    ]
    return docs.sparkSession.createDataFrame(rows, "sample string, is_random boolean")


def _random_identifier(rng: random.Random, vocabulary: list[str]) -> str:
    parts = rng.choices(vocabulary, k=rng.randint(1, 4))
    if rng.random() < 0.1:
        parts.append(str(rng.choice([rng.randrange(100), rng.randrange(1990, 2040)])))
    apply_case = rng.choice(
        [str.lower, str.lower, str.capitalize, str.capitalize, str.upper]
    )
    return rng.choice(["", "", "", "_", "_", "-", "/"]).join(map(apply_case, parts))


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text_column: str = "text",
    min_length: int = 12,
    min_score: float = 8.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Add `secrets`: the `kind`, `start` and `end` (in code points) of each match, ordered by start and then kind.

    Each pattern is matched independently, leftmost first and without overlap. For an assignment, the span covers the
    value, or everything from the keyword to the end of the value if `whole_matches` is set. The model also reports a
    token as kind `random` if it has at least `min_length` characters, contains a letter, scores above `min_score` and
    is not contained in a pattern match. The default `min_length` is the smallest minimum length of any pattern.

    Texts are scanned in full, without a shuffle. Null and empty texts have no secrets, duplicate rows are scanned
    independently, and empty input gives empty output.
    """
    token_pattern = f"{TOKEN_CHARACTER}{{{min_length},}}"
    scan_block = partial(
        _scan,
        model=model,
        token=token_pattern,
        min_score=min_score,
        whole_matches=whole_matches,
    )
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_struct_fields(
        docs, map_blocks(text_column, scan_block, schema, block_bytes=4 * 1024**2)
    )


def _scan(
    block: TextBlock,
    model: RandomnessModel,
    token: str,
    min_score: float,
    whole_matches: bool,
) -> dict:
    # Prefilter with one linear pass in Arrow to skip the slower span extraction for rows with no match.
    prefilter = "|".join(
        f"(?:{pattern})"
        for pattern in [token, *(pattern for pattern, _ in SECRET_PATTERNS.values())]
    )
    secrets = [[] for _ in range(len(block))]
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(block.array, prefilter)
    ).to_pylist():
        text = block.array[row_index].as_py().decode(errors="replace")
        regex_hits = _match_secret_patterns(text, whole_matches)
        starts, max_ends = [start for _, start, _ in regex_hits], [
            0,
            *accumulate((end for _, _, end in regex_hits), max),
        ]
        model_hits = [
            (RANDOM_KIND, *match.span())
            for match in re.finditer(token, text)
            if max_ends[bisect_left(starts, match.start() + 1)] < match.end()
            and any(map(str.isalpha, match[0]))
            and model.score(match[0]) > min_score
        ]
        secrets[row_index] = sorted(
            regex_hits + model_hits, key=lambda secret: secret[1]
        )
    return {"secrets": secrets}


def _match_secret_patterns(
    text: str, whole_matches: bool
) -> list[tuple[str, int, int]]:
    matches = [
        (kind, *match.span(0 if whole_matches else 1))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(matches, key=lambda secret: secret[1])
