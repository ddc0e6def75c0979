"""Entity name dictionary, prepared for matching against billions of tokens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.functions.columns import rows_digest
from placeweave.functions.text import normalize_entity_name, is_token
from placeweave.operators.joins import Lookup

# Sentinel that preserves pages without mentions through the join. Real tokens are never empty.
NO_MENTION = ""


def normalize_gazetteer_names(gazetteer: DataFrame) -> DataFrame:
    """Add the normalized city name as ``entity`` and drop rows without a name."""
    return gazetteer.withColumn("entity", normalize_entity_name("city")).filter(
        "entity != ''"
    )


class Dictionary:
    """Lookup of the distinct ``names.entity`` values that are valid tokens, with a ``digest``."""

    def __init__(self, names: DataFrame):
        entity = F.col("entity")
        sentinel = names.sparkSession.range(1, numPartitions=1).select(
            F.lit(NO_MENTION)
        )
        length = F.nullifzero(F.length(entity))
        self._names = Lookup(
            names.select(entity).filter(is_token(entity)).union(sentinel).distinct(),
            "entity",
            shortest=F.min(length),
            longest=F.max(length),
            digest=rows_digest("entity"),
        )
        self.digest: str = self._names.metrics["digest"]
        self.shortest: int = self._names.metrics["shortest"] or 1
        self.longest: int = self._names.metrics["longest"] or 1

    def keep(self, df: DataFrame) -> DataFrame:
        """Keep rows whose ``entity`` is in the dictionary, dropping most others pre-shuffle."""
        candidates, _ = self._names.sift(df)
        return self._names.join(candidates, how="left_semi")
