"""Token totals by source, language and tokenizer version, kept up to date by changes.

Totals are sums, so a change is a signed row: an insert adds a document and its tokens, a
delete takes them away, and a revised count does both.  Each batch of changes is summed and
stored under its own name; a batch counts once its write is complete, and applying it again
does nothing.  So a failed or repeated run never counts twice, and no batch reads the
documents of an earlier one.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from callscope.session import path_exists

TOKENIZER = "byte_bpe_multi_50k"
#: How the tokenizer cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]


@lru_cache(2)
def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """A worker's copy of the tokenizer, kept from task to task."""
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def token_count(spark: SparkSession, text: Column, folder: str | None = None) -> Column:
    """Tokens of a text; null has none.  The rank file is read where the job starts."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{TOKENIZER}.tiktoken"), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        encode = load_encoding(ranks.value).encode_ordinary
        return pa.array([len(encode(x.as_py())) for x in texts], pa.int64())

    return count(F.coalesce(text.cast("string"), F.lit("")))


class TokenRollup:
    """Totals stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Commit a batch of changes, unless it has been; whether it was new.

        ``changes`` has source, lang, tokenizer, tokens and sign (1 adds, -1 removes).  Null
        sources, languages and tokenizers are groups of their own; rows without tokens or
        sign change nothing; repeated rows count each.
        """
        folder = f"{self.path}/batches/{quote(batch, safe='')}"
        if path_exists(self.spark, f"{folder}/_SUCCESS"):
            return False
        (changes.where("tokens is not null and sign is not null").groupBy(GROUP)
         .agg(F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).cast("long").alias("tokens"))
         .write.mode("overwrite").parquet(folder))
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents, tokens over all committed batches; empty groups are left out."""
        schema = "source string, lang string, tokenizer string, documents long, tokens long"
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batches")
        store = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [x.getPath().toString() for x in store.listStatus(folder)] if store.exists(folder) else []
        done = [name for name in names if path_exists(self.spark, f"{name}/_SUCCESS")]
        stored = self.spark.read.schema(schema).parquet(*done) if done else self.spark.createDataFrame([], schema)
        return (stored.groupBy(GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents != 0 or tokens != 0"))
