"""Digests of many rows joined into one text, without ever building that text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a group without rows would have.
OF_NOTHING = hashlib.sha256(b"").hexdigest()


def joined_sha256(pieces: DataFrame, key: str, order: Sequence[str], separator: str) -> DataFrame:
    """(key, sha256): the SHA-256 of each key's ``piece`` strings, in order, with a separator between.

    The rows of a key are streamed through one running digest, so a key with very many rows
    needs no more memory than one with few. ``key`` is a long without nulls, ``piece`` has none.
    """
    mark = separator.encode()

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, running = None, None
        for frame in frames:
            keys, out = frame[key].tolist(), []
            for k, piece in zip(keys, frame["piece"]):
                if running is None or k != last:
                    if running is not None:
                        out.append((last, running.hexdigest()))
                    last, running = k, hashlib.sha256()
                else:
                    running.update(mark)
                running.update(piece.encode())
            if out:
                yield pd.DataFrame(out, columns=[key, "sha256"])
        if running is not None:
            yield pd.DataFrame([(last, running.hexdigest())], columns=[key, "sha256"])

    rows = pieces.select(F.col(key).cast("long").alias(key), *order, "piece")
    return rows.repartition(key).sortWithinPartitions(key, *order).select(key, "piece").mapInPandas(digest, f"{key} long, sha256 string")
