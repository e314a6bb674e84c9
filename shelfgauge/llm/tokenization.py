"""SentencePiece encoding and decoding of DataFrame columns. Neither needs a shuffle."""

import os
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size

from shelfgauge.llm.piece_model import PieceModel
from shelfgauge.llm.piece_transducer import PieceTransducer
from shelfgauge.llm.workers import prepare_workers, text_slices, with_fields

DEFAULT_MODEL = "piece_bpe_32k.model"

_MAX_MODEL_BYTES = 64 * 1024 * 1024
# Each distinct word is tokenized only once per batch of this size.
_ENCODE_BATCH_BYTES = 2 * 1024 * 1024


class Tokenizer:
    """A SentencePiece model, broadcast to the executors and compiled once per Python worker.

    Rows are processed independently, with no truncation, id filtering or deduplication.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None) -> None:
        """Load the local file ``model_path``, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        if model_path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        if path.stat().st_size > _MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large for a SentencePiece model")
        model_bytes = path.read_bytes()
        # Validate on the driver so that an invalid model fails here rather than in every task.
        PieceModel.parse(model_bytes)
        prepare_workers(spark)
        self._content = spark.sparkContext.broadcast(model_bytes)

    @property
    def transducer(self) -> PieceTransducer:
        return _compile_model(self._content.value)

    def encode(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Tokenize ``text``, adding ``token_ids`` and ``n_tokens``.

        Null and empty texts have no tokens. Control tokens such as ``</s>`` are never emitted; in
        the input they are treated as plain text. With ``verify``, the ids are decoded again and
        ``round_trip`` indicates whether the result matches the input. It is false if the
        normaliser changes the text, as it does for U+2581.
        """

        @arrow_udf("token_ids array<int>, round_trip boolean")
        def encode_texts(texts: pa.Array) -> pa.Array:
            slices = text_slices(texts, _ENCODE_BATCH_BYTES)
            return pa.concat_arrays(
                [self._encode_slice(texts[rows], verify) for rows in slices]
            )

        fields = ("token_ids", "round_trip") if verify else ("token_ids",)
        docs = with_fields(docs, encode_texts("text"), *fields)
        return docs.withColumn("n_tokens", size("token_ids").cast("long"))

    def decode(self, encoded_docs: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``text`` column. A null or empty list gives an empty string.

        Control tokens are skipped, invalid ids decode as the unknown token, and each invalid UTF-8
        byte decodes as U+FFFD.
        """

        @arrow_udf("string")
        def decode_tokens(token_ids: pa.Array) -> pa.Array:
            return self.transducer.decode(token_ids)

        return encoded_docs.withColumn("text", decode_tokens("token_ids"))

    def _encode_slice(self, texts: pa.Array, verify: bool) -> pa.StructArray:
        token_ids = self.transducer.encode(texts)
        round_trip = pa.nulls(len(texts), pa.bool_())
        if verify:
            round_trip = pc.equal(
                self.transducer.decode(token_ids), texts.fill_null("")
            )
        return pa.StructArray.from_arrays(
            [token_ids, round_trip], ["token_ids", "round_trip"]
        )


@lru_cache(maxsize=2)
def _compile_model(model_bytes: bytes) -> PieceTransducer:
    return PieceTransducer(PieceModel.parse(model_bytes))
