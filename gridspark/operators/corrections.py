"""Current value per (area, hour) from every landing of the load table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AREA_HOUR = ["cod_areacarga", "din_instante"]
LANDING = [*AREA_HOUR, "dat_ingestao", "val_cargaenergiamwmed"]


def landings(carga: DataFrame) -> DataFrame:
    """Distinct landings: exact repeated rows count once."""
    return carga.select(*LANDING).distinct()


def current_state(landed: DataFrame) -> DataFrame:
    """Latest landing per key (ties: larger value, null last); versions = distinct landings."""
    v = F.col("val_cargaenergiamwmed")
    out = landed.groupBy(*AREA_HOUR).agg(
        F.max(F.struct(F.col("dat_ingestao"), v.isNotNull().alias("has"), v)).alias("r"),
        F.count("*").cast("int").alias("versions"))
    return out.select(*AREA_HOUR, F.col("r.val_cargaenergiamwmed").alias("val_cargaenergiamwmed"),
                      F.col("r.dat_ingestao").alias("dat_ingestao"), "versions")
