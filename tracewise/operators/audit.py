"""Audits a user runs on a production trace table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.operators.ingest import price_traces
from tracewise.sources.schema import RAW_COLUMNS

# Relative tolerance of a billed cost against the price book.
COST_TOLERANCE = 1e-6


def integrity_audit(raw: DataFrame, conformed: DataFrame, stored: list[str]) -> DataFrame:
    """Rows, ids, repeats, days, null prompts and costs, missing columns.

    ``stored`` names the columns that the files hold; ``raw`` has all, with nulls for the others.

    Each figure is an aggregate: repeated ids come from grouping by the key.
    Deliveries equal in (trace_id, ingested_at) are copies of each other, so
    distinct whole rows are counted as distinct (trace_id, ingested_at)
    pairs, which avoids shuffling the text columns.
    """
    missing = sorted(set(RAW_COLUMNS) - set(stored))
    per_id = raw.groupBy("trace_id").agg(F.count(F.lit(1)).alias("_n"))
    ids = per_id.agg(F.count(F.lit(1)).alias("distinct_trace_ids"),
                     F.count_if(F.col("_n") > 1).alias("repeated_ids"),
                     F.sum("_n").alias("rows"))
    distinct_rows = (raw.select("trace_id", "ingested_at").distinct()
                     .agg(F.count(F.lit(1)).alias("_distinct_rows")))
    days = raw.agg(F.countDistinct(F.to_date("ts")).alias("days"))
    nulls = conformed.agg(F.count_if(F.col("prompt").isNull()).alias("null_prompts"),
                          F.count_if(F.col("cost_usd").isNull()).alias("null_costs"))
    missing_col = F.array(*[F.lit(m) for m in missing]).cast("array<string>")
    out = ids.crossJoin(distinct_rows).crossJoin(days).crossJoin(nulls)
    return out.select(
        F.col("rows").cast("long").alias("rows"), "distinct_trace_ids",
        F.col("repeated_ids").cast("long").alias("repeated_ids"),
        (F.col("rows") - F.col("_distinct_rows")).cast("long").alias("exact_repeat_rows"),
        F.col("days").cast("long").alias("days"),
        F.col("null_prompts").cast("long").alias("null_prompts"),
        F.col("null_costs").cast("long").alias("null_costs"),
        missing_col.alias("missing_columns"),
        ((F.size(missing_col) == 0) & (F.col("null_prompts") == 0) & (F.col("null_costs") == 0)
         & (F.col("repeated_ids") == 0)).alias("passed"))


def cost_audit(conformed: DataFrame, prices: DataFrame) -> DataFrame:
    """Traces whose billed cost is off from the price book or cannot be checked."""
    d = price_traces(conformed, prices, "cost_usd")
    exp = F.col("priced_cost_usd")
    issue = (F.when(F.col("price_in").isNull(), F.lit("unpriced_model"))
             .when(F.col("prompt_tokens").isNull() | F.col("completion_tokens").isNull(), F.lit("missing_tokens"))
             .when(F.col("cost_usd").isNull(), F.lit("missing_cost"))
             .when(F.abs(F.col("cost_usd") - exp) > F.lit(COST_TOLERANCE) * F.abs(exp), F.lit("mismatch")))
    return (d.select("trace_id", "model", "cost_usd", exp.alias("expected_cost_usd"), issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def rollup_reconciliation(conformed: DataFrame) -> DataFrame:
    """Spend and tokens by model, date and tenant each add up to the totals.

    One ``GROUPING SETS`` aggregate yields the three breakdowns and the total
    in a single shuffle; ``grouping_id`` tells the sets apart.
    """
    gs = (conformed.select("model", "date", "tenant", "cost_usd", "total_tokens")
          .groupingSets([["model"], ["date"], ["tenant"], []], "model", "date", "tenant")
          .agg(F.grouping_id().alias("_gid"), F.sum("cost_usd").alias("_cost"),
               F.sum("total_tokens").cast("long").alias("_tokens")))
    # grouping_id bits follow (model, date, tenant): 3 = model only, 5 = date only, 6 = tenant only.
    dim = (F.when(F.col("_gid") == 3, F.lit("model")).when(F.col("_gid") == 5, F.lit("date"))
           .when(F.col("_gid") == 6, F.lit("tenant")))
    groups = (gs.where(F.col("_gid") != 7).groupBy(dim.alias("dimension"))
              .agg(F.count(F.lit(1)).alias("groups"), F.sum("_cost").alias("group_cost_sum"),
                   F.sum("_tokens").cast("long").alias("group_token_sum")))
    total = gs.where(F.col("_gid") == 7).select(F.col("_cost").alias("total_cost"),
                                               F.col("_tokens").alias("total_tokens"))
    out = groups.crossJoin(F.broadcast(total))
    return out.select(
        "dimension", "groups", "group_cost_sum", "total_cost",
        (F.abs(F.col("group_cost_sum") - F.col("total_cost")) <= F.lit(COST_TOLERANCE) * F.abs(F.col("total_cost")))
        .alias("cost_matches"),
        "group_token_sum", "total_tokens",
        (F.col("group_token_sum") == F.col("total_tokens")).alias("tokens_match")).orderBy("dimension")
