"""Deterministic train/test splits, folds and samples based on a hash of each row's key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgepole.functions.hashing import is_sampled, key_digest, key_hash
from ridgepole.functions.sql import project, quote

SEED = 42


@dataclass(frozen=True)
class EvaluationProtocol:
    """Model evaluation settings: the seed for all sampling, test fraction and number of folds."""

    seed: int = SEED
    test_share: float = 0.2
    folds: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1 or self.folds < 2:
            raise ValueError(
                "The test share must lie between 0 and 1, with at least two folds"
            )


DEFAULT_PROTOCOL = EvaluationProtocol()


def assign_splits(
    df: DataFrame, key: str, protocol: EvaluationProtocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Add ``split_name`` ("train" or "test") and, for training rows, a 0-based ``fold``.

    Assignment depends only on the row's key, so it is stable when other rows are added or removed.
    """
    is_test = is_sampled(str(protocol.seed), quote(key), protocol.test_share)
    fold = f"int({key_hash(f'fold:{protocol.seed}', quote(key))} % {protocol.folds})"
    split_df = project(df, "*", split_name=f"if({is_test}, 'test', 'train')")
    return project(split_df, "*", fold=f"if(split_name = 'train', {fold}, NULL)")


def sample_fixed_size(
    df: DataFrame, key: str, size: int, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of ``size`` rows, or all rows if there are fewer."""
    return df.orderBy(
        F.expr(key_digest(f"sample:{seed}", quote(key))), quote(key)
    ).limit(size)


def sample_by_fraction(
    df: DataFrame, key: str, fraction: float, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample that includes each row with probability ``fraction``."""
    return (
        df
        if fraction >= 1
        else df.filter(is_sampled(f"sample:{seed}", quote(key), fraction))
    )
