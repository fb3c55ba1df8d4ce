"""Score documents with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Each text is tokenized into ASCII-lowercased words followed by an end token. All training n-grams are counted, without
pruning. The filter uses about 12 bits per distinct n-gram and is broadcast if its measured size is at most
`BROADCAST_BYTES`. A larger filter stays sharded and lookups are shuffled to it, with identical results.
Exact word counts take 16 bytes each and quickly outgrow the filter, so they always stay sharded.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from tabletree.llm.arrays import (
    combine_hashes,
    from_binary,
    sizes_to_offsets,
    row_sums,
    to_binary,
    to_contiguous_array,
)
from tabletree.llm.blocks import Blocks, get_block_id
from tabletree.llm.bloom import LEVEL_COUNTS, CountFilter, build_shard
from tabletree.llm.parcels import (
    hashes_to_addresses,
    apply_per_shard,
    message_schema,
    build_messages,
    unpack_values,
    lookup_values,
)
from tabletree.llm.texts import Words, select_id_and_text, slice_text_batches
from tabletree.sources.tables import materialize

ORDER = 2
SHARD_BYTES = 6 * 2**20
BROADCAST_BYTES = 128 * 2**20
# A context with count c has weight INTERPOLATION_WEIGHT * c / (c + SMOOTHING_COUNT); the lower order gets the rest.
INTERPOLATION_WEIGHT = 0.7
SMOOTHING_COUNT = 50

# Words never contain spaces, so these special tokens cannot collide with a word.
_END, _START = " end", " start"
_WORD_HASH_SEED = 1
_SHARD_SCHEMA = "shard long, n_bytes long, n_tokens long, n_distinct long, bits binary, name binary, count binary"
_RESPONSE_SCHEMA = "block long, shard long, is_words boolean, answer binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Materialized `counts` and training corpus totals. Each row holds a filter shard and its exact word counts."""

    counts: DataFrame
    order: int
    shards: int
    n_tokens: int
    n_distinct: int


def train_model(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Count all n-grams of up to `order` tokens. Null text is treated as empty, and rows are not deduplicated."""
    if order < 1:
        raise ValueError("the order must be at least 1")
    texts = select_id_and_text(docs).select("text")
    shards = (docs.agg(F.sum(octet_length("text"))).first()[0] or 0) // SHARD_BYTES + 1
    messages = texts.mapInArrow(
        partial(_count_ngrams, order, shards), message_schema("count", "name")
    )
    counts = materialize(apply_per_shard(messages, _build_shard, _SHARD_SCHEMA))
    totals = counts.agg(F.sum("n_tokens"), F.sum("n_distinct")).first()
    return LanguageModel(counts, order, shards, totals[0] or 0, totals[1] or 0)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    `score` is the log10 probability of the whole text, interpolated from the filter's counts for each order.
    `base_score` is a unigram baseline that uses exact counts with add-0.5 smoothing, and `n_known` is the number of
    tokens seen in training.

    A null or empty text consists of just the end token. Duplicate rows and null ids each get their own result. If the
    model was trained on an empty corpus, every token maps to the unknown token and has probability 1.
    """
    blocks = Blocks.store(docs.select("doc_id", "text"))
    order = model.order
    shards = model.shards
    broadcast_filter = _broadcast_if_small(model)
    requests = blocks.apply(
        partial(_build_lookup_requests, order, shards, broadcast_filter is None),
        message_schema("name"),
    )
    counts_df = (
        model.counts
        if broadcast_filter is None
        else model.counts.withColumn("bits", lit(b""))
    )
    responses = (
        requests.groupBy("shard")
        .cogroup(counts_df.groupBy("shard"))
        .applyInArrow(_lookup_counts, _RESPONSE_SCHEMA)
    )
    total = model.n_tokens + (model.n_distinct + 1) / 2
    return blocks.apply(
        partial(_score_block, order, shards, total, broadcast_filter),
        _SCORE_SCHEMA,
        responses,
    )


def _broadcast_if_small(model: LanguageModel) -> Broadcast | None:
    n_bytes = model.counts.agg(F.sum("n_bytes")).first()[0] or 0
    if n_bytes + 8 * model.shards > BROADCAST_BYTES:
        return None
    sizes = dict(model.counts.select("shard", "n_bytes").collect())
    offsets = sizes_to_offsets(
        np.array([sizes.get(shard, 0) for shard in range(model.shards)])
    )
    data = np.empty(n_bytes, np.uint8)
    for shard, bits in model.counts.select("shard", "bits").toLocalIterator():
        data[offsets[shard] : offsets[shard + 1]] = np.frombuffer(bits, np.uint8)
    return model.counts.sparkSession.sparkContext.broadcast((data, offsets))


class _NGrams:
    """The n-grams of a batch of texts. Unigrams are processed once per vocabulary entry.

    `singles` holds each unigram's address. Positions cover all tokens, followed by one start token per text, and
    `entries` maps each position to its vocabulary index. For each order from 2 up, `longer` holds the address of the
    n-gram ending at each position.
    """

    def __init__(self, texts: pa.Array, order: int, shards: int):
        self.tokens = tokens = _tokenize(texts)
        self.entries = np.append(
            tokens.codes, np.full(len(tokens.counts), len(tokens.vocabulary) - 1)
        )
        self.before = _get_predecessors(tokens)
        hashes = tokens.vocabulary_hashes()
        self.singles = hashes_to_addresses(hashes, shards)
        self.longer = []
        self.sending_order = np.argsort(self.singles, kind="stable")
        ngram_hashes = token_hashes = hashes[self.entries]
        for _ in range(1, order):
            ngram_hashes = combine_hashes(ngram_hashes[self.before], token_hashes)
            self.longer.append(hashes_to_addresses(ngram_hashes, shards))

    @property
    def addresses(self) -> np.ndarray:
        """The unigram addresses, followed by those of each higher order."""
        return np.concatenate([self.singles, *self.longer])

    def word_parcels(self, block: int, **values: np.ndarray) -> pa.Table:
        """Build messages with `values` for each vocabulary entry, plus a second, full-width hash as its `name`."""
        values["name"] = self.tokens.vocabulary_hashes(_WORD_HASH_SEED)
        payload = {name: column[self.sending_order] for name, column in values.items()}
        return build_messages(block, self.singles[self.sending_order], **payload)


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into words and append an end token. The last vocabulary entry is the start token."""
    words = Words.of(pc.ascii_lower(to_contiguous_array(texts)))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([_END, _START], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return Words(vocabulary, codes, words.offsets + np.arange(len(words.offsets)))


def _get_predecessors(tokens: Words) -> np.ndarray:
    """Return the predecessor of each `_NGrams` position. A start token's predecessor is also a start token."""
    n_tokens = len(tokens.codes)
    predecessors = np.arange(-1, n_tokens + len(tokens.counts) - 1)
    predecessors[tokens.offsets] = n_tokens
    return predecessors


def _concat_messages(words: pa.Table, ngrams: pa.Table) -> pa.Table:
    """Concatenate word and n-gram messages. `name` is null for the n-gram messages."""
    return pa.concat_tables([ngrams, words], promote_options="default")


def _count_ngrams(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, SHARD_BYTES):
        yield from _build_count_messages(
            _NGrams(batch["text"], order, shards)
        ).to_batches()


def _build_count_messages(ngrams: _NGrams) -> pa.Table:
    word_counts = np.bincount(
        ngrams.tokens.codes, minlength=len(ngrams.singles)
    ).astype(np.uint32)
    # The start token only serves as context, so it is counted in the filter but not in the exact word counts.
    start_addresses = np.full(len(ngrams.tokens.counts), ngrams.singles[-1])
    addresses, counts = np.unique(
        np.concatenate([start_addresses, *ngrams.longer]), return_counts=True
    )
    return _concat_messages(
        ngrams.word_parcels(0, count=word_counts),
        build_messages(0, addresses, count=counts.astype(np.uint32)),
    )


def _sum_counts_by_key(
    parcels: pa.Table, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    codes, unique_keys = pd.factorize(keys)
    counts = np.bincount(codes, unpack_values(parcels, "count", np.uint32)).astype(
        np.int64
    )
    return unique_keys[counts > 0], counts[counts > 0]


def _build_shard(parcels: pa.Table) -> pa.Table:
    bits = build_shard(
        *_sum_counts_by_key(parcels, unpack_values(parcels, "key", np.uint32))
    )
    words = parcels.filter(pc.is_valid(parcels["name"]))
    word_hashes, counts = _sum_counts_by_key(
        words, unpack_values(words, "name", np.uint64)
    )
    stats = {
        "n_bytes": [len(bits)],
        "n_tokens": [counts.sum()],
        "n_distinct": [len(word_hashes)],
    }
    payload = {
        "bits": [bits.tobytes()],
        "name": [word_hashes.tobytes()],
        "count": [counts.tobytes()],
    }
    return pa.table({"shard": parcels["shard"][:1], **stats, **payload})


def _build_lookup_requests(
    order: int, shards: int, with_probes: bool, block: pa.Table, _: pa.Table
) -> pa.Table:
    """Build requests for the exact counts of a block's words and, if `with_probes` is true, its n-gram levels."""
    ngrams = _NGrams(block["text"], order if with_probes else 1, shards)
    block_id = get_block_id(block)
    probes = (
        np.sort(pd.unique(ngrams.addresses)) if with_probes else np.empty(0, np.uint64)
    )
    return _concat_messages(
        ngrams.word_parcels(block_id).drop_columns("key"),
        build_messages(block_id, probes),
    )


def _lookup_counts(parcels: pa.Table, shard: pa.Table) -> pa.Table:
    """Return an `answer` for each request: exact word counts or n-gram levels, in the order of the requested keys."""
    parcels = parcels.append_column("is_words", pc.is_valid(parcels["name"]))
    words = parcels.filter(parcels["is_words"])
    ngrams = parcels.filter(pc.invert(parcels["is_words"]))
    word_hashes, word_offsets = from_binary(words["name"], np.uint64)
    exact_counts = lookup_values(
        word_hashes,
        unpack_values(shard, "name", np.uint64),
        unpack_values(shard, "count", np.int64),
    )
    (keys, offsets), bits = from_binary(ngrams["key"], np.uint32), unpack_values(
        shard, "bits", np.uint8
    )
    levels = CountFilter(bits, np.array([0, len(bits)])).levels(keys.astype(np.uint64))
    responses = pa.concat_arrays(
        [to_binary(exact_counts, word_offsets), to_binary(levels, offsets)]
    )
    return (
        pa.concat_tables([words, ngrams])
        .select(["block", "shard", "is_words"])
        .append_column("answer", responses)
    )


def _score_block(
    order: int,
    shards: int,
    total: float,
    shared: Broadcast | None,
    block: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    def unpack_responses(is_words: bool, dtype: type) -> np.ndarray:
        return unpack_values(
            answers.filter(pc.equal(answers["is_words"], is_words)).sort_by("shard"),
            "answer",
            dtype,
        )

    ngrams = _NGrams(block["text"], order, shards)
    tokens = ngrams.tokens
    exact_counts = np.empty(len(ngrams.singles), np.int64)
    exact_counts[ngrams.sending_order] = unpack_responses(True, np.int64)

    codes, unique_addresses = pd.factorize(ngrams.addresses, sort=True)
    levels = (
        unpack_responses(False, np.uint8)
        if shared is None
        else CountFilter(*shared.value).levels(unique_addresses)
    )
    unigram_levels, higher_order_levels = np.split(levels[codes], [len(ngrams.singles)])
    levels_by_order = [
        unigram_levels[ngrams.entries],
        *higher_order_levels.reshape(order - 1, len(ngrams.entries)),
    ]
    probabilities = _interpolate(levels_by_order, ngrams.before, total)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_tokens": tokens.counts,
            "n_known": tokens.total(pa.array(exact_counts > 0)),
            "base_score": tokens.total(
                pa.array(np.log10((exact_counts + 0.5) / total))
            ),
            "score": row_sums(
                np.log10(probabilities[: len(tokens.codes)]), tokens.offsets
            ),
        }
    )


def _interpolate(
    levels: Sequence[np.ndarray], predecessors: np.ndarray, total: float
) -> np.ndarray:
    """Compute each token's interpolated probability from the per-order `levels` of the n-grams ending at it."""
    lower_order = levels[0]
    probabilities = np.minimum((LEVEL_COUNTS[lower_order] + 0.5) / total, 1)
    for level in levels[1:]:
        context_counts = LEVEL_COUNTS[lower_order[predecessors]]
        # An n-gram cannot be more frequent than its prefix or suffix. This bound corrects many filter overestimates.
        lower_order = np.minimum(
            level, np.minimum(lower_order, lower_order[predecessors])
        )
        weight = INTERPOLATION_WEIGHT / (context_counts + SMOOTHING_COUNT)
        probabilities = (
            weight * LEVEL_COUNTS[lower_order]
            + (1 - weight * context_counts) * probabilities
        )
    return probabilities
