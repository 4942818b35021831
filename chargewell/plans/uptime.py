"""How reliably charge points work, per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewell.functions.codes import OCCUPIED
from chargewell.operators.samples import combined_status, status_readings
from chargewell.plans.stations import AVAILABLE

OUT_OF_SERVICE = "OutOfService"


def operator_uptime(history: DataFrame, evse_lake: DataFrame) -> DataFrame:
    """Uptime, outages and mean time to repair per operator.

    A sample is up if its status is Available or Occupied and down if it is OutOfService;
    others don't count.  An outage is a run of down samples of one EVSE, whatever lies between
    them; it ends with the EVSE's next up sample and is open without one.  EVSEs that the master
    feed doesn't list form the NULL operator.
    """
    down, up = F.col("status") == OUT_OF_SERVICE, F.col("status").isin(AVAILABLE, OCCUPIED)
    samples = (status_readings(history).groupBy("evse_id", "ts").agg(combined_status()).where(up | down)
               .select("evse_id", F.unix_seconds("ts").alias("at"), down.alias("down")))
    before = F.coalesce(F.lag("down").over(Window.partitionBy("evse_id").orderBy("at")), F.lit(False))
    # an EVSE's outages and repairs alternate, so their lengths add up to the repairs' times less the outages'
    fails, works_again = F.col("down") & ~F.col("before"), ~F.col("down") & F.col("before")
    evses = samples.withColumn("before", before).groupBy("evse_id").agg(
        F.count_if(~F.col("down")).alias("up"), F.count(F.lit(1)).alias("samples"), F.count_if(fails).alias("outages"),
        F.count_if(works_again).alias("repairs"), F.sum(F.when(works_again, F.col("at")).when(fails, -F.col("at"))).alias("seconds"),
        F.max(F.when(fails, F.col("at"))).alias("last"))
    is_open = F.col("outages") > F.col("repairs")
    operators = evse_lake.select(F.col("EvseID").alias("evse_id"), F.col("OperatorID").alias("operator_id"))
    return (evses.withColumn("seconds", F.col("seconds") + F.when(is_open, F.col("last")).otherwise(0))
            .join(operators, "evse_id", "left").groupBy("operator_id")
            .agg(F.count(F.lit(1)).alias("n_evses"), (F.sum("up") / F.sum("samples")).alias("uptime_rate"),
                 F.sum("outages").alias("n_outages"), F.count_if(is_open).alias("n_open_outages"),
                 F.try_divide(F.sum("seconds") / 3600, F.sum("repairs")).alias("mean_repair_hours")))
