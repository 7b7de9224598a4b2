"""Byte-pair encoding of whole texts, and decoding.

Long texts are cut into pieces that Spark encodes in parallel.  The pieces are then joined two by two, as
a tree: a growing window around each cut is encoded again until both ends of it stand where no token can
cross and agree with the tokens that the pieces already have there.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.llm.texts import slices

PIECE = 65_536  # characters
WINDOW = 32  # characters on either side of a cut, doubled until both sides agree
REMEMBERED = 300_000  # words whose tokens a worker keeps

#: White space as Unicode defines it.  No token crosses it, nor the edge of a digit.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = re.compile(f"[{SPACE}]+")
PUNCTUATION = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'  # no apostrophe, which can begin a token with letters
HARD = re.compile(f"[{SPACE}0-9]")


class WordEncoder:
    """A tokenizer that drops white space and encodes each word by itself, remembering words it has met."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.names = [""] * (max(names.values(), default=-1) + 1)
        for name, i in names.items():
            self.names[i] = name
        self.last = np.array([name.endswith("</w>") for name in self.names])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.split(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn({w for ws in split for w in ws}.difference(self.known))
        return [np.frombuffer(b"".join([self.known[w] for w in ws]), np.int32) for ws in split]

    @staticmethod
    def split(text: str) -> list[str]:
        """What stands between white space, in lower case where that is sure to be the tokenizer's own."""
        if "<|" not in text and "\u03a3" not in text:  # control tokens; a letter whose lower case depends on its place
            text = text.lower()
        return SPLIT.split(text) if re.search("[\x1c-\x1f]", text) else text.split()

    def learn(self, new: set[str]) -> None:
        """Remember the tokens of new words.

        Most are letters with punctuation behind, which the tokenizer takes apart: those letters are encoded many
        at a time, and where each word's tokens end shows by their mark for the end of a word.
        """
        parts = {word: (core, word[len(core) :]) for word in new if (core := word.rstrip(PUNCTUATION)).isalpha()}
        letters = list({core for core, _ in parts.values()}.difference(self.known))
        rest = list(new.difference(parts) | {tail for _, tail in parts.values()}.difference(self.known))
        for at in range(0, len(letters), 256):
            run = letters[at : at + 256]
            ids = np.array(self.tokenizer.encode(" ".join(run), add_special_tokens=False).ids, np.int32)
            ends = (np.flatnonzero(self.last[ids]) + 1) * 4
            if len(ends) != len(run):
                rest += run
                continue
            raw = ids.tobytes()
            self.known.update(zip(run, [raw[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False)], strict=True))
        for word, got in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self.known[word] = np.array(got.ids, np.int32).tobytes()
        self.known.update({word: self.known[core] + self.known[tail] for word, (core, tail) in parts.items()})

    def join(self, left: tuple[str, np.ndarray], right: tuple[str, np.ndarray]) -> tuple[str, np.ndarray]:
        """The text and tokens of two neighbouring pieces as one."""
        (before, left_ids), (after, right_ids) = left, right
        reach = WINDOW
        while True:
            cut = max((m.start() for m in HARD.finditer(before[-reach:])), default=None)
            head = len(before) - min(reach, len(before)) + cut if cut is not None else 0
            end = HARD.search(after[:reach])
            tail = end.start() if end else len(after)
            reached = (cut is not None or reach >= len(before)) and (end or reach >= len(after))
            if reached:
                old_left, old_right, new = self.encode([before[head:], after[:tail], before[head:] + after[:tail]])
                kept = len(left_ids) - len(old_left)
                if np.array_equal(left_ids[kept:], old_left) and np.array_equal(right_ids[: len(old_right)], old_right):
                    return before + after, np.concatenate([left_ids[:kept], new, right_ids[len(old_right) :]])
                if reach >= max(len(before), len(after)):
                    return before + after, self.encode([before + after])[0]
            reach *= 2

    def join_all(self, pieces: list[tuple[str, np.ndarray]]) -> np.ndarray:
        while len(pieces) > 1:
            pieces = [self.join(*pieces[i : i + 2]) if i + 1 < len(pieces) else pieces[i] for i in range(0, len(pieces), 2)]
        return pieces[0][1]


@cache
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` with the tokens of ``text`` in the column ``ids`` (replaced if there is one).

    ``tokenizer`` is a tokenizers file, readable under that path on every machine, whose pre-tokenizer drops white
    space and separates digits.  Control tokens written out in a text count as such.  A null text has no tokens.
    """

    def encode_all(texts: pa.Array) -> pa.Array:
        run = encoder(tokenizer).encode
        return token_lists([ids for part in slices(texts) for ids in run([t or "" for t in part.to_pylist()])])

    def join_all(pieces: pa.Array) -> pa.Array:
        run = encoder(tokenizer).join_all
        return token_lists([run([(p["piece"], np.array(p["ids"], np.int32)) for p in row.as_py()]) for row in pieces])

    # Spark merges a deterministic function into each later use of its result, and so would encode once for every use.
    encode, join = (F.arrow_udf(f, "array<int>").asNondeterministic() for f in (encode_all, join_all))
    documents = documents.drop("ids")
    is_long = F.coalesce(F.char_length("text") > PIECE, F.lit(False))
    short = documents.filter(~is_long).withColumn("ids", encode("text"))
    columns = [F.col(f"`{c}`") for c in documents.columns]
    starts = F.sequence(F.lit(1), F.char_length("text"), F.lit(PIECE))
    joined = (
        documents.filter(is_long)
        .select(F.monotonically_increasing_id().alias("row"), F.struct(*columns).alias("kept"),
                F.transform(starts, lambda at: F.substring(F.col("text"), at, F.lit(PIECE))).alias("pieces"))
        .select("row", F.posexplode("pieces").alias("place", "piece"), "kept")
        .select("row", "place", "piece", F.when(F.col("place") == 0, F.col("kept")).alias("kept"))
        .repartition("row", "place")
        .withColumn("ids", encode("piece"))
        .groupBy("row")
        .agg(F.first("kept", ignorenulls=True).alias("kept"),
             F.sort_array(F.collect_list(F.struct("place", "piece", "ids"))).alias("pieces"))
        .select("kept.*", join("pieces").alias("ids"))
    )
    return short.unionByName(joined)


def decode_tokens(tokenizer: str):
    """A function on columns of token lists that gives their text."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        own = encoder(tokenizer)
        ends = rows.offsets.to_numpy()
        ids = rows.values.to_numpy(zero_copy_only=False)
        if own.tokenizer.decoder is not None:
            return pa.array([own.tokenizer.decode(ids[a:b], skip_special_tokens=False) for a, b in zip(ends, ends[1:], strict=False)])
        names = pa.array(own.names).take(pa.array(ids))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), names), " ")

    return decode


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; returns doc_id, n_tokens, ids_sha256 and decoded_sha256."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return token_digests(encode_texts(documents, tokenizer), tokenizer)


def token_digests(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Number of tokens, and digests of the token numbers (joined by spaces) and of the decoded text."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_tokens(tokenizer)("ids"), 256).alias("decoded_sha256"),
    )
