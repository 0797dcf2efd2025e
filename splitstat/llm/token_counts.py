"""Token counts without token ids.

A byte-level tokenizer first cuts text into pre-tokens (words with their space,
numbers, punctuation) and then splits each by itself.  So a text's count is
the sum, over its distinct pre-tokens, of frequency times tokens in one.  The
join of frequencies with counts happens inside the tasks: shuffled, it would
move several times the text.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitstat.llm.text import packed, slices

#: How byte-level tokenizers of this family cut text.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A task forgets its counts when it knows more pre-tokens than this.
KNOWN_PRE_TOKENS = 300_000


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``row`` (all columns of ``docs`` but the text), ``text`` and ``n_tokens``.

    ``tokenizer`` is the path, on the session's own machine, of a byte-level
    tokenizer of the ``tokenizers`` library.  Its special strings count as one
    token wherever they stand.  A null or empty text has no tokens.
    A tokenizer that cuts text by another rule than ``PRE_TOKEN`` is refused.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()
    rule = json.loads(model)["pre_tokenizer"] or {}
    if (rule.get("type"), rule.get("use_regex", True), rule.get("add_prefix_space")) != ("ByteLevel", True, False):
        raise ValueError(f"{tokenizer} cuts text by another rule than byte-level tokenizers of this family")
    rows = packed(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        own = Tokenizer.from_str(model)
        special = [t.content for t in own.get_added_tokens_decoder().values()]
        cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        find, tokens = regex.compile(PRE_TOKEN).findall, {}
        for batch in slices(batches, "text"):
            frequencies, totals = [], []
            for text in batch.column("text").to_pylist():
                parts = cut.split(text or "")
                totals.append(len(parts) - 1)
                frequencies.append(Counter(find(parts[0])))
                for part in parts[1:]:
                    frequencies[-1].update(find(part))
            if len(tokens) > KNOWN_PRE_TOKENS:
                tokens.clear()
            new = [*{t for f in frequencies for t in f if t not in tokens}]
            for at in range(0, len(new), 10_000):
                some = new[at : at + 10_000]
                tokens.update(zip(some, map(len, own.encode_batch_fast(some, add_special_tokens=False)), strict=True))
            for k, f in enumerate(frequencies):
                totals[k] += sum(n * tokens[t] for t, n in f.items())
            yield pa.record_batch({"row": batch.column("row"), "text": batch.column("text"), "n_tokens": pa.array(totals, pa.int64())})

    return rows.mapInArrow(count, f"row {rows.schema['row'].dataType.simpleString()}, text string, n_tokens long")


def token_count_report(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Job: bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(docs, path).select(
        "row.doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
