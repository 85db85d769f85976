"""What viewers bring in, how many an ad reaches, and how many watch at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import clean_id, ratio, utc_date

MICROS_A_DAY = 86_400_000_000
MONEY_SUM = "decimal(28,6)"


def rates_on(days: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """``days`` (currency, event_date) with ``rate``, the US dollars per unit that held on that day.

    The latest published rate counts until the next one, and of several for a day the one
    published last.  Days before a currency's first rate are left out.
    """
    published = fx_rates.filter("usd_per_unit is not null").select(
        F.upper(F.trim("currency")).alias("currency"), "rate_date", "ingestion_timestamp", "usd_per_unit")
    return (days.join(published, "currency").filter("rate_date <= event_date").groupBy("currency", "event_date")
            .agg(F.max_by("usd_per_unit", F.struct("rate_date", "ingestion_timestamp", "usd_per_unit")).alias("rate")))


def viewer_value(payments: DataFrame, ad_events: DataFrame, dim_user: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Payments and ad revenue of every viewer in US dollars, with country and month of signup.

    Succeeded and refunded payments count, converted at the rate of their day;
    ``unconverted_payments`` have an amount but no rate and add nothing.
    """
    paid = payments.filter(F.col("status").isin("succeeded", "refunded") & F.col("amount_usd").isNotNull())
    rates = rates_on(paid.select("currency", "event_date").distinct(), fx_rates)  # a row for each currency and day
    rate = F.when(F.col("currency") == "USD", F.lit(1).cast("decimal(18,8)")).otherwise(F.col("rate"))
    nothing = F.lit(0).cast(MONEY_SUM)
    parts = [
        paid.join(rates, ["currency", "event_date"], "left").select(
            "user_id", F.round(F.col("amount_usd") * rate, 6).cast(MONEY_SUM).alias("paid"),
            rate.isNull().cast("bigint").alias("unconverted"), nothing.alias("ads")),
        payments.select("user_id", nothing, F.lit(0).cast("bigint"), nothing),
        ad_events.select("user_id", nothing, F.lit(0).cast("bigint"), F.col("revenue_usd").cast(MONEY_SUM)),
        dim_user.select("user_id", nothing, F.lit(0).cast("bigint"), nothing),
    ]
    rows = parts[0].union(parts[1]).union(parts[2]).union(parts[3]).withColumn("user_id", clean_id("user_id"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast(MONEY_SUM)
    sums = (rows.filter("user_id is not null").groupBy("user_id")
            .agg(total("paid").alias("payments_usd"), F.sum("unconverted").alias("unconverted_payments"),
                 total("ads").alias("ad_revenue_usd")))
    viewers = dim_user.select("user_id", "country", F.trunc(utc_date("signup_ts"), "month").alias("signup_month"))
    return sums.join(viewers, "user_id", "left").select(
        "user_id", "country", "signup_month", "payments_usd", "unconverted_payments", "ad_revenue_usd",
        (F.col("payments_usd") + F.col("ad_revenue_usd")).cast(MONEY_SUM).alias("total_usd"))


def campaign_reach_frequency(ad_events: DataFrame) -> DataFrame:
    """Viewers, clicks and reach of each campaign by how often a viewer saw it.

    ``reach_share`` is the share of the campaign's viewers who saw it at least that often.
    """
    seen = (ad_events.filter("campaign_id is not null and user_id is not null").groupBy("campaign_id", "user_id")
            .agg(F.count_if(F.col("event_type") == "impression").alias("exposures"),
                 F.count_if(F.col("event_type") == "click").alias("clicks")).filter("exposures > 0"))
    by_count = seen.groupBy("campaign_id", "exposures").agg(F.count("*").alias("viewers"), F.sum("clicks").alias("clicks"))
    often = Window.partitionBy("campaign_id").orderBy(F.desc("exposures"))  # a row for each number of exposures
    everyone = Window.partitionBy("campaign_id")
    return by_count.select(
        "campaign_id", "exposures", "viewers", "clicks", ratio("clicks", F.col("viewers") * F.col("exposures")).alias("ctr"),
        ratio(F.sum("viewers").over(often), F.sum("viewers").over(everyone)).alias("reach_share"))


def peak_concurrent_streams(playback: DataFrame) -> DataFrame:
    """The most streams open at one moment, per UTC date and title, and for all titles (NULL).

    A stream is one session's viewing of one title, open from its first to its last event,
    both included.  ``peak_ts`` is the earliest moment of the date with that many open.

    Openings and closings are added up by minute first.  The streams open when a minute
    begins come from the sums before it, so only the changes within one minute of a date
    are ever put in order together.
    """
    moment = F.unix_micros("event_ts")
    streams = (playback.filter("session_id is not null and content_id is not null").groupBy("session_id", "content_id")
               .agg(F.min(moment).alias("opens"), F.max(moment).alias("closes")))
    day = lambda c: F.floor(F.col(c) / MICROS_A_DAY)
    daily = streams.withColumn("day", F.explode(F.sequence(day("opens"), day("closes")))).withColumn("midnight", F.col("day") * MICROS_A_DAY)
    changes = F.array(F.struct(F.greatest("opens", "midnight").alias("at"), F.lit(1).alias("change")),
                      F.struct((F.col("closes") + 1).alias("at"), F.lit(-1).alias("change")))
    titles = F.array(F.col("content_id"), F.lit(None).cast("string"))
    moments = (daily.select("day", "midnight", "content_id", F.explode(changes).alias("c"))
               .filter(F.col("c.at") < F.col("midnight") + MICROS_A_DAY)
               .select("day", F.explode(titles).alias("content_id"), F.col("c.at").alias("at"), "c.change")
               .groupBy("day", "content_id", "at").agg(F.sum("change").alias("change"))
               .withColumn("minute", F.floor(F.col("at") / 60_000_000)))
    minutes = moments.groupBy("day", "content_id", "minute").agg(F.sum("change").alias("sum"))
    earlier = Window.partitionBy("day", "content_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = minutes.select(F.col("day").alias("d"), F.col("content_id").alias("c"), F.col("minute").alias("m"),
                            F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("day", "content_id", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.withColumn("within", F.sum("change").over(within)).join(
        before, (F.col("day") == F.col("d")) & F.col("content_id").eqNullSafe(F.col("c")) & (F.col("minute") == F.col("m")))
    best = F.max(F.struct((F.col("before") + F.col("within")).alias("open"), (-F.col("at")).alias("at")))
    return counted.groupBy("day", "content_id").agg(best.alias("best")).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("kpi_date"), "content_id",
        F.col("best.open").alias("peak_streams"), F.timestamp_micros(-F.col("best.at")).alias("peak_ts"))
