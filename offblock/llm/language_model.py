"""An n-gram language model trained on a full corpus and used to score whole texts.

The model is not pruned, so it grows with the corpus. It is kept on shared storage in files of
bounded size: vocabulary partitions, hashed by word, and trie shards, hashed by the first two words
of an n-gram. Spark routes each lookup to the task that has memory-mapped the relevant file.

Each order is interpolated with the next lower one, down to add-one smoothed unigram frequencies::

    P(word | context) = (max(n(context, word) - d, 0) + d * t * P(word | shorter)) / n(context)

Here ``d`` is the ``DISCOUNT`` and ``t`` the number of distinct words following the context. The
successors of a one-word context span all shards, so bigrams use its ``prior_strength`` s instead::

    P(word | context) = (n(context, word) + s * P(word)) / (n(context) + s)

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an
end-of-sequence (EOS) token. The first word is conditioned on an EOS token.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from offblock.llm.arrays import (
    hash_partition,
    distinct_rows,
    to_list_array,
    list_sums,
    mix64,
    lengths_to_offsets,
)
from offblock.llm.blocks import Blocks, BlockEntries, BlockSizing
from offblock.llm.ngram_trie import (
    CERTAIN,
    IMPOSSIBLE,
    PAD_WORD_ID,
    PROBABILITY_OF_CODE,
    backoff_weight,
    build_trie,
    mmap_arrays,
    lookup_ngrams,
    write_arrays,
)
from offblock.llm.parcels import ENTRIES_PER_BATCH, Columns, pack_columns
from offblock.llm.tables import store
from offblock.operators.checks import InputValidationError
from offblock.sources.workspace import (
    list_dir,
    qualified_path,
    require_shared_mount,
    temporary_dir,
    create_app_temp_dir,
)

ORDER = 3

_EOS_FINGERPRINT = 0


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata: storage location, partitioning and training token counts."""

    folder: str
    order: int
    vocabulary_parts: int
    shards: int
    tokens: int = 0
    distinct_tokens: int = 0

    @classmethod
    def load(cls, model_dir: str) -> "LanguageModel":
        """Load a trained model from ``model_dir``."""
        return cls(
            model_dir,
            **{k: int(v[0]) for k, v in mmap_arrays(f"{model_dir}/model").items()},
        )


def train_language_model(
    documents: DataFrame,
    model_dir: str | None = None,
    order: int = ORDER,
    sizing: BlockSizing = BlockSizing(),
) -> LanguageModel:
    """Train a model on the ``text`` column. Nulls are treated as empty, and duplicates all count.

    The model is written to ``model_dir``, which must be empty and accessible to PyArrow on every
    executor. If omitted, it is written to shared scratch space for the lifetime of the application.
    """
    with temporary_dir(documents.sparkSession, "training-tokens") as scratch_dir:
        return _train(documents, lit(True), model_dir, order, sizing, scratch_dir)[0]


def score_texts(
    documents: DataFrame, model: LanguageModel, sizing: BlockSizing = BlockSizing()
) -> DataFrame:
    """Score each row of ``documents`` (``doc_id``, ``text``; other columns are ignored).

    ``score`` is the log10 probability of the row's ``n_tokens`` tokens, and ``perplexity`` is
    derived from both. ``n_known`` counts the tokens seen in training. ``base_score`` is the log10
    probability under the add-one unigram model, where all unknown words share one vocabulary entry.

    Null text is treated as empty and has only an EOS token. Duplicate rows and null ids are scored
    normally, and long texts are not truncated. A model trained on no data assigns every text
    probability 1.
    """
    with temporary_dir(documents.sparkSession, "scored-tokens") as scratch_dir:
        return _score_blocks(
            _encode_texts(documents, model, sizing, scratch_dir), model, scratch_dir
        )


def train_and_score(
    training_docs: DataFrame,
    other_docs: DataFrame,
    model_dir: str | None = None,
    order: int = ORDER,
    sizing: BlockSizing = BlockSizing(),
) -> tuple[LanguageModel, DataFrame]:
    """Train on ``training_docs`` and score both inputs, tokenizing each text only once."""
    with temporary_dir(training_docs.sparkSession, "tokens") as scratch_dir:
        model, training_blocks = _train(
            training_docs, col("doc_id"), model_dir, order, sizing, scratch_dir
        )
        blocks = training_blocks.joined_by(
            _encode_texts(other_docs, model, sizing, scratch_dir)
        )
        return model, _score_blocks(blocks, model, scratch_dir)


def _train(
    texts: DataFrame,
    label: Column,
    model_dir: str | None,
    order: int,
    sizing: BlockSizing,
    scratch_dir: str,
) -> tuple[LanguageModel, Blocks]:
    """Train a model and return it with the training texts encoded as word ids."""
    spark = texts.sparkSession
    if order < 2:
        raise ValueError("The order must be at least 2")
    if model_dir and list_dir(spark, model_dir):
        raise InputValidationError(f"{model_dir} is not empty")
    model_dir = (
        _resolve_shared_folder(spark, model_dir)
        if model_dir
        else create_app_temp_dir(spark, "language-model")
    )
    with temporary_dir(spark, "training-words") as staging_dir:
        blocks = Blocks.of(texts, label, sizing, staging_dir)
        num_partitions = sizing.parts(blocks.distinct_words)
        num_shards = sizing.parts(blocks.words)
        model = _write_vocabulary(
            blocks, LanguageModel(model_dir, order, num_partitions, num_shards)
        )
        encoded_blocks = _encode_blocks(blocks, model, staging_dir, scratch_dir)
    _write_tries(encoded_blocks, model)
    metadata = {
        name: np.array([value])
        for name, value in asdict(model).items()
        if name != "folder"
    }
    write_arrays(f"{model_dir}/model", metadata)
    return model, encoded_blocks


def _encode_texts(
    texts: DataFrame, model: LanguageModel, sizing: BlockSizing, scratch_dir: str
) -> Blocks:
    with temporary_dir(texts.sparkSession, "scored-words") as staging_dir:
        blocks = Blocks.of(texts, col("doc_id"), sizing, staging_dir)
        return _encode_blocks(blocks, model, staging_dir, scratch_dir)


def _score_blocks(blocks: Blocks, model: LanguageModel, scratch_dir: str) -> DataFrame:
    def build_requests(body: Columns) -> BlockEntries:
        return _extract_ngrams(body, model)

    def query_trie(shard_id: int, ngrams: Columns) -> Columns:
        return lookup_ngrams(mmap_arrays(f"{model.folder}/tries/{shard_id}"), ngrams)

    def compute_scores(doc_ids: pa.Array, body: Columns, codes: Columns) -> pa.Table:
        lengths, _, counts, tokens = body
        unigram_probs = (counts[tokens] + 1) / (
            model.tokens + model.distinct_tokens + 1
        )
        probs = (
            PROBABILITY_OF_CODE[codes[0]]
            + backoff_weight(counts)[np.roll(tokens, 1)] * unigram_probs
        )
        for shift in range(1, model.order - 1):
            # N-grams are looked up where they start, so shift the results to their last token.
            backoff_codes = _shift_right(codes[2 * shift - 1], shift, CERTAIN)
            ngram_codes = _shift_right(codes[2 * shift], shift, IMPOSSIBLE)
            probs = (
                PROBABILITY_OF_CODE[ngram_codes]
                + PROBABILITY_OF_CODE[backoff_codes] * probs
            )
        offsets = lengths_to_offsets(lengths)
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_tokens": lengths,
                "n_known": list_sums(counts[tokens] > 0, offsets),
                "base_score": list_sums(np.log10(unigram_probs), offsets, np.float64),
                "score": list_sums(np.log10(np.minimum(probs, 1)), offsets, np.float64),
            }
        )

    id_type = blocks.rows.schema["labels"].dataType.elementType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double"
    scores = blocks.consult(
        model.shards,
        build_requests,
        query_trie,
        compute_scores,
        schema,
        scratch_dir,
        ENTRIES_PER_BATCH,
    )
    return store(
        scores.withColumn("perplexity", 10 ** (-col("score") / col("n_tokens")))
    )


def _resolve_shared_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. On a cluster, reject local paths outside a shared mount."""
    path = qualified_path(spark, path)
    if path.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        require_shared_mount(spark, path)
    return path


def _shift_right(codes: np.ndarray, shift: int, fill_value: int) -> np.ndarray:
    return np.append(np.full(shift, fill_value), codes)[: len(codes)]


def _write_vocabulary(blocks: Blocks, model: LanguageModel) -> LanguageModel:
    """Count words and write the vocabulary. Each partition assigns ids by descending frequency."""
    num_partitions = model.vocabulary_parts

    def count_words(block_id: int, body: Columns) -> tuple[np.ndarray, Columns]:
        lengths, vocabulary, tokens = body
        fingerprints = np.append(vocabulary, _EOS_FINGERPRINT)
        return hash_partition(fingerprints, num_partitions), [
            fingerprints,
            np.append(np.bincount(tokens), len(lengths)),
        ]

    def write_partition(
        partition_id: int, batches: Iterator[Columns]
    ) -> Iterator[pa.RecordBatch]:
        fingerprints, counts = next(batches, [np.zeros(0, np.int64)] * 2)
        fingerprints, inverse = np.unique(fingerprints, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        arrays = {
            "prints": fingerprints,
            "ids": ranks * num_partitions + partition_id + 1,
            "counts": counts,
        }
        write_arrays(f"{model.folder}/vocabulary/{partition_id}", arrays)
        yield pa.record_batch(
            {"tokens": [counts.sum()], "different": [len(fingerprints)]}
        )

    partition_stats = blocks.gather(
        num_partitions, count_words, write_partition, "tokens long, different long"
    )
    num_tokens, num_distinct = (
        store(partition_stats).agg(F.sum("tokens"), F.sum("different")).first()
    )
    return replace(model, tokens=num_tokens, distinct_tokens=num_distinct)


def _encode_blocks(
    blocks: Blocks, model: LanguageModel, staging_dir: str, scratch_dir: str
) -> Blocks:
    """Encode blocks with the model's word ids, appending an EOS token to each document.

    Each encoded body holds the token count per document, the block's sorted word ids, their
    training counts, and each token's index into those ids. Index 0 is reserved for unknown words.
    """

    def build_requests(body: Columns) -> BlockEntries:
        fingerprints = np.append(body[1], _EOS_FINGERPRINT)
        return BlockEntries(
            hash_partition(fingerprints, model.vocabulary_parts),
            [fingerprints],
            np.arange(len(fingerprints)),
        )

    def query_vocabulary(partition_id: int, requests: Columns) -> Columns:
        vocabulary = mmap_arrays(f"{model.folder}/vocabulary/{partition_id}")
        indices = np.searchsorted(vocabulary["prints"], requests[0])
        found = np.append(vocabulary["prints"], 0)[indices] == requests[0]
        return [
            np.append(vocabulary[name], 0)[indices] * found
            for name in ("ids", "counts")
        ]

    def encode_block(labels: pa.Array, body: Columns, responses: Columns) -> pa.Table:
        lengths, vocabulary, tokens = body
        word_ids, inverse = np.unique(
            np.append(responses[0], PAD_WORD_ID), return_inverse=True
        )
        counts = np.zeros(len(word_ids), np.int64)
        counts[inverse[:-1]] = responses[1]
        tokens = inverse[np.insert(tokens, np.cumsum(lengths), len(vocabulary))]
        body = pack_columns([lengths + 1, word_ids, counts, tokens])
        return pa.table(
            {"labels": to_list_array(labels, [len(labels)]), "body": [body]}
        )

    schema = f"labels {dict(blocks.rows.dtypes)['labels']}, body binary"
    encoded_df = blocks.consult(
        model.vocabulary_parts,
        build_requests,
        query_vocabulary,
        encode_block,
        schema,
        staging_dir,
        ENTRIES_PER_BATCH,
    )
    encoded_df = store(
        encoded_df.withColumn("block", monotonically_increasing_id()), scratch_dir
    )
    return replace(blocks, rows=encoded_df)


def _extract_ngrams(body: Columns, model: LanguageModel) -> BlockEntries:
    """Extract the n-gram starting one position before each token, truncated at an unknown word or EOS.

    Entries are sorted by shard, so each shard's payload is a contiguous slice of memory.
    """
    word_ids = body[1]
    tokens = body[3].astype(np.int32)
    eos_token = tokens[-1]
    columns = [np.roll(tokens, 1)]
    can_extend = columns[0] != PAD_WORD_ID
    for lookahead in range(model.order - 1):
        columns.append(np.roll(tokens, -lookahead) * can_extend)
        can_extend = (columns[-1] != PAD_WORD_ID) & (columns[-1] != eos_token)
    first_hashes, second_hashes = mix64(word_ids).view(np.uint32).reshape(-1, 2).T
    shard_ids = (
        first_hashes.take(columns[0]) + second_hashes.take(columns[1])
    ) % model.shards
    unique_indices, inverse = distinct_rows([shard_ids, *columns])
    ngrams = [word_ids.take(column.take(unique_indices)) for column in columns]
    return BlockEntries(
        shard_ids.take(unique_indices).astype(np.int64), ngrams, inverse
    )


def _write_tries(blocks: Blocks, model: LanguageModel) -> None:
    def count_ngrams(block_id: int, body: Columns) -> tuple[np.ndarray, Columns]:
        _, word_ids, counts, _ = body
        shard_ids, ngrams, inverse, _ = _extract_ngrams(body, model)
        return shard_ids, [
            np.bincount(inverse),
            counts[np.searchsorted(word_ids, ngrams[0])],
            *ngrams,
        ]

    def write_shard(
        shard_id: int, batches: Iterator[Columns]
    ) -> Iterator[pa.RecordBatch]:
        merged = [np.zeros(0, np.int64)] * (model.order + 2)
        for batch in batches:
            counts, *other_cols = map(np.append, merged, batch)
            unique_indices, inverse = distinct_rows(other_cols[1:])
            merged = [
                np.bincount(inverse, counts).astype(np.int64),
                *(c[unique_indices] for c in other_cols),
            ]
        counts, first_word_counts, *ngrams = merged
        write_arrays(
            f"{model.folder}/tries/{shard_id}",
            build_trie(ngrams, counts, first_word_counts),
        )
        yield pa.record_batch({"shard": [shard_id], "ngrams": [len(counts)]})

    store(
        blocks.gather(
            model.shards,
            count_ngrams,
            write_shard,
            "shard long, ngrams long",
            ENTRIES_PER_BATCH,
        )
    )
