"""Score documents by cross-entropy difference between two n-gram models.

The target model is fitted to documents known to be good, the background model
to all documents. Both count pairs of tokens over one vocabulary and are smoothed
alike, so their losses per token can be subtracted: documents below zero read
more like the target than the corpus does. The counts grow with the corpus.

Texts are packed into blocks. Each block asks for the counts of its distinct
tokens and pairs, whose keys are dealt to buckets by their first bits. A bucket
adds up what all blocks have counted and answers each one in the order of its
keys, so neither keys nor texts have to accompany the answers.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.lineage import checkpointed
from transitlens.llm.texthash import hash_words, mix, multipliers, text_blocks

#: Weight of a token's overall share in each estimate after another token, in observations.
PRIOR = 5.0
#: Target ids that are broadcast as they are.
BROADCAST_IDS = 1 << 20
#: Words of 64 bits in the bitmap that finds the target's rows; it bounds what is broadcast.
BITMAP_WORDS = 1 << 20
#: Bytes of text in a block, and in the texts whose keys a bucket takes on average. A longer text is a block of its own.
BLOCK_BYTES = 1 << 23
#: What a key counts, in its last two bits.
_TOKEN, _BEFORE, _PAIR = np.arange(3, dtype=np.uint64)
_PLACE = multipliers(2, 9)
#: Kinds of characters by their first byte: letters 0, digits 1, others in ASCII 2, those of three and more bytes 3.
_KIND = np.array([0 if chr(b).isalpha() else 1 if chr(b).isdigit() else 2 for b in range(128)] + [0] * 96 + [3] * 32, np.uint8)


def token_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, token before (0 at the start of a row) and token, for every token.

    Tokens are runs of letters or of digits, and single other characters. Those of
    three bytes and more stand alone, as many of their scripts put no spaces between words.
    """
    first_bytes = np.flatnonzero((data & 0xC0) != 0x80)
    kind = _KIND[data[first_bytes]]
    cut = kind >= 2
    cut[1:] |= kind[1:] != kind[:-1]
    words = hash_words(data, offsets, first_bytes[cut])
    before = np.zeros_like(words.hashes)
    before[1:] = words.hashes[:-1]
    count = np.diff(words.first)
    before[words.first[:-1][count > 0]] = 0
    return np.repeat(np.arange(len(count)), count), before, words.hashes


@dataclass
class Counted:
    """Distinct keys of a block in ascending order, and for every token its row and the places of its three keys."""

    keys: np.ndarray
    row: np.ndarray
    token: np.ndarray
    before: np.ndarray
    pair: np.ndarray


def _key(values: np.ndarray, kind: np.uint64) -> np.ndarray:
    return mix(values) & ~np.uint64(3) | kind


def count_keys(texts: pa.Array) -> Counted:
    """Keys of the tokens in ``texts``, of the tokens before them (0 at the start of a row) and of both together."""
    found = [(row + at, before, token) for at, data, offsets in text_blocks(texts) for row, before, token in [token_pairs(data, offsets)]]
    if not found:
        return Counted(np.zeros(0, np.uint64), *np.zeros((4, 0), np.int64))
    row, before, token = (np.concatenate(part) for part in zip(*found, strict=True))
    tokens, token_at = np.unique(token, return_inverse=True)
    befores = np.append(tokens, np.uint64(0))
    # The token before is the one counted last, unless a row begins.
    before_at = np.where(before == 0, len(tokens), np.roll(token_at, 1))
    pairs, pair_at = np.unique(before_at * len(befores) + token_at, return_inverse=True)
    first, second = np.divmod(pairs, len(befores))
    keys = np.concatenate([
        _key(tokens, _TOKEN), _key(befores, _BEFORE), _key(befores[first] * _PLACE[0] + tokens[second] * _PLACE[1], _PAIR)
    ])
    order = np.argsort(keys)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return Counted(keys[order], row, place[token_at], place[len(tokens) + before_at], place[len(tokens) + len(befores) + pair_at])


def _pack(block_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of rows, compressed, with the bytes of their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_blocks(batch.column("text"), block_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9))) as stream:
                    stream.write_batch(batch.slice(at, len(offsets) - 1))
                yield pa.RecordBatch.from_pydict({"size": [len(data)], "rows": [sink.getvalue().to_pybytes()]})

    return run


def _unpack(rows: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(rows.as_buffer()).read_all().combine_chunks()


def _text(rows: pa.Table) -> pa.Array:
    return rows.column("text").chunk(0)


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers of 64 bits with their first bytes together, then the second ones and so on, as the higher ones are mostly 0."""
    return zlib.compress(np.ascontiguousarray(values.reshape(-1).view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _restored(packed: pa.Scalar, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(packed.as_buffer()), np.uint8).reshape(8, -1).T).view(kind)[:, 0]


def _numbers(packed: pa.ChunkedArray) -> np.ndarray:
    """Counts in the target and in the corpus, a row for each key."""
    return np.concatenate([np.zeros((0, 2), np.int64), *(_restored(p, np.int64).reshape(2, -1).T for p in packed)])


def _ask(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's keys, as steps from one to the next, and what it has counted, for each bucket of keys that agree in their first ``bits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch.column("block"), batch.column("rows"), strict=True):
                rows = _unpack(packed)
                counted = count_keys(_text(rows))
                chosen = rows.column("chosen").to_numpy()[counted.row]
                numbers = np.zeros((len(counted.keys), 2), np.int64)
                for at in (counted.token, counted.before, counted.pair):
                    numbers[:, 0] += np.bincount(at[chosen], minlength=len(numbers))
                    numbers[:, 1] += np.bincount(at, minlength=len(numbers))
                bucket = (counted.keys >> np.uint64(64 - bits)).astype(np.int64)
                first = np.flatnonzero(np.diff(bucket, prepend=-1))
                spans = list(zip(first, np.append(first[1:], len(bucket)), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(bucket[first]), pa.array([block.as_py()] * len(first), pa.int64()),
                        pa.array([_squeezed(np.diff(counted.keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
                        pa.array([_squeezed(numbers[a:b].T) for a, b in spans], pa.binary()),
                    ],
                    ["bucket", "block", "keys", "numbers"],
                )

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """Add up the counts of one bucket and answer each block; the first row also has the bucket's share of the totals."""
    keys = [np.cumsum(_restored(k, np.uint64)) for k in asked.column("keys")]
    numbers = _numbers(asked.column("numbers"))
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.stack([np.bincount(at, numbers[:, i], len(distinct)).astype(np.int64) for i in range(2)], axis=1)
    answers = np.split(total[at], np.cumsum([len(k) for k in keys])[:-1])
    tokens = distinct & np.uint64(3) == _TOKEN
    sums = np.zeros((3, len(keys)), np.int64)
    sums[:, 0] = tokens.sum(), *total[tokens].sum(axis=0)
    return pa.table({
        "block": asked.column("block"), "bucket": asked.column("bucket"),
        "numbers": pa.array([_squeezed(a.T) for a in answers], pa.binary()),
        "vocabulary": sums[0], "target": sums[1], "corpus": sums[2],
    })


def _score(vocabulary: int, target: int, corpus: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Mean losses of a block's rows, given the answers of all buckets."""
    # Counts weigh as if both models had seen equally much text; else the larger one would be smoothed less.
    weights = (1.0, target / corpus if target else 1.0)

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        rows = _unpack(blocks.column("rows")[0])
        counted = count_keys(_text(rows))
        numbers = _numbers(answers.sort_by("bucket").column("numbers"))
        n_tokens = np.bincount(counted.row, minlength=len(rows))
        out = {"id": rows.column("id"), "n_tokens": pa.array(n_tokens)}
        for i, (name, size, weight) in enumerate(zip(("target_loss", "corpus_loss"), (target, corpus), weights, strict=True)):
            number = numbers[:, i] * weight
            share = (number[counted.token] + 1) / max(1.0, size * weight + vocabulary)
            loss = -np.log((number[counted.pair] + PRIOR * share) / (number[counted.before] + PRIOR))
            mean = np.bincount(counted.row, loss, len(rows)) / np.maximum(n_tokens, 1)
            out[name] = pa.array(mean, mask=n_tokens == 0)
        return pa.table(out)

    return run


def marked_rows(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """``texts`` with a column ``chosen`` that tells whether their ``id`` is in ``chosen``, without moving most of the others.

    Up to ``BROADCAST_IDS`` ids are broadcast. Of more, a bitmap of their hashes, at
    most ``BITMAP_WORDS`` rows however many ids there are, tells which rows may be
    chosen, and only those are joined. ``chosen`` holds each id once.
    """
    marks = chosen.withColumn("chosen", F.lit(True))
    mark = F.coalesce("chosen", F.lit(False))
    if chosen.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        return texts.join(F.broadcast(marks), "id", "left").withColumn("chosen", mark)
    hashed = f"pmod(xxhash64(id), {64 * BITMAP_WORDS})"
    word, bit = F.expr(f"shiftright({hashed}, 6)"), F.expr(f"shiftleft(1L, cast({hashed} % 64 AS int))")
    bitmap = F.broadcast(chosen.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")))
    found = (word == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0)
    likely = texts.join(bitmap, found, "left_semi").join(marks, "id", "left")
    others = texts.join(bitmap, found, "left_anti").withColumn("chosen", F.lit(False))
    return likely.withColumn("chosen", mark).unionByName(others)


def score_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Loss per token of every document under both models, and their difference.

    ``target`` names the good documents in a column called ``id_col``. Returns one
    row for each row of ``docs``: the id, ``n_tokens``, ``target_loss`` and
    ``corpus_loss`` (nats per token) and ``difference`` (the first less the
    second). NULL and empty texts have no tokens and NULL losses. Repeated rows
    count, and are scored, as often as they occur. Without any target documents
    the target model is uniform.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    chosen = target.select(F.col(id_col).cast(texts.schema["id"].dataType).alias("id")).dropna().distinct()
    packed = marked_rows(texts, chosen).mapInArrow(_pack(BLOCK_BYTES), "size long, rows binary")
    blocks = checkpointed(packed.withColumn("block", F.monotonically_increasing_id()))
    size = blocks.agg(F.sum("size")).first()[0] or 0
    bits = max(1, (size // BLOCK_BYTES).bit_length())
    asked = blocks.select("block", "rows").mapInArrow(_ask(bits), "bucket long, block long, keys binary, numbers binary")
    kind = "block long, bucket long, numbers binary, vocabulary long, target long, corpus long"
    answers = checkpointed(asked.groupBy("bucket").applyInArrow(_answer, kind))
    totals = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("vocabulary", "target", "corpus"))).first()
    id_type = texts.schema["id"].dataType.simpleString()
    scores = (
        blocks.select("block", "rows").groupBy("block")
        .cogroup(answers.select("block", "bucket", "numbers").groupBy("block"))
        .applyInArrow(_score(*totals), f"id {id_type}, n_tokens long, target_loss double, corpus_loss double")
    )
    return scores.withColumn("difference", F.col("target_loss") - F.col("corpus_loss")).withColumnRenamed("id", id_col)
