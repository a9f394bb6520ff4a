"""What tenants were invoiced at month close against what they owe today, and what they would owe on other models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.sources.staging import stage


def chargeback_restatement(traces: DataFrame, resends: DataFrame) -> DataFrame:
    """Per (month, tenant): the invoiced and the owed sum, their difference and the traces behind it.

    A month is invoiced from the deliveries that had arrived when it ended and is
    owed from all of them.  Either way a trace counts with its latest delivery, a
    re-export winning ties, in the month and for the tenant that this delivery
    names.  ``changed_traces`` are those that count on one side only or with
    another cost.  Traces without a cost add nothing; a null tenant is a tenant.
    """
    def deliveries(df: DataFrame, resent: int) -> DataFrame:
        month = F.trunc("ts", "month")
        return df.select("trace_id", F.struct("ingested_at", F.lit(resent).alias("resent"), month.alias("month"),
                                              "tenant", "cost_usd").alias("d"))

    every = deliveries(traces, 0).union(deliveries(resends, 1))
    months = every.select(F.col("trace_id").alias("id"), F.col("d.month").alias("month")).distinct()
    in_time = F.col("d.ingested_at") < F.add_months("month", 1).cast("timestamp_ntz")
    states = (every.join(months, F.col("trace_id") == F.col("id")).groupBy("trace_id", "month")
              .agg(F.max(F.when(in_time, F.col("d"))).alias("then"), F.max("d").alias("now")))

    # A latest delivery that names another month is no trace of this one.
    then, now = (F.when(F.col(f"{s}.month") == F.col("month"), F.col(s)) for s in ("then", "now"))
    sides = states.select("month", then.alias("then"), now.alias("now"))
    same = (F.col("then").isNotNull() & F.col("now").isNotNull() & F.col("then.tenant").eqNullSafe(F.col("now.tenant")))
    cost0, cost1, nothing = F.col("then.cost_usd"), F.col("now.cost_usd"), F.lit(None).cast("double")

    def entry(tenant: str, invoiced, owed, changed):
        return F.struct(F.col(tenant).alias("tenant"), invoiced.alias("invoiced"), owed.alias("owed"), changed.alias("changed"))

    entries = F.when(same, F.array(entry("now.tenant", cost0, cost1, ~cost0.eqNullSafe(cost1)))).otherwise(F.filter(F.array(
        F.when(F.col("then").isNotNull(), entry("then.tenant", cost0, nothing, F.lit(True))),
        F.when(F.col("now").isNotNull(), entry("now.tenant", nothing, cost1, F.lit(True)))), lambda e: e.isNotNull()))
    return (sides.select("month", F.explode(entries).alias("e")).groupBy("month", F.col("e.tenant").alias("tenant"))
            .agg(F.coalesce(F.sum("e.invoiced"), F.lit(0.0)).alias("invoiced_usd"), F.coalesce(F.sum("e.owed"), F.lit(0.0)).alias("owed_usd"),
                 F.count_if("e.changed").alias("changed_traces"))
            .select("month", "tenant", "invoiced_usd", "owed_usd",
                    F.round(F.col("owed_usd") - F.col("invoiced_usd"), 9).alias("adjustment_usd"), "changed_traces"))


def model_switch_whatif(conformed: DataFrame, prices: DataFrame) -> DataFrame:
    """Per tenant, model and other model: today's cost and hallucination rate, and those to expect after a switch.

    Token counts stay as they are, and a trace is expected to fail as often as all
    tenants' traces on the other model do for its topic.  Traces without a token
    count add no cost.  The expected rate is null if the other model never had one
    of the topics.  Models outside the price book are left out; a null tenant or
    topic is one of its own.  Costs are linear in tokens, so one scan sums them per
    tenant, model and topic, and the price book multiplies these few rows only.
    """
    counted = F.col("prompt_tokens").isNotNull() & F.col("completion_tokens").isNotNull()
    use = stage(conformed.groupBy("tenant", "model", "topic").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_hallucination").alias("bad"),
        F.sum(F.when(counted, F.col("prompt_tokens"))).alias("tokens_in"),
        F.sum(F.when(counted, F.col("completion_tokens"))).alias("tokens_out")), "use-by-topic")
    rates = use.groupBy("model", "topic").agg((F.sum("bad") / F.sum("n")).alias("rate"))

    def side(name: str) -> tuple[DataFrame, DataFrame]:
        book = prices.select(F.col("model").alias(name), F.col("price_in").alias(f"{name}_in"), F.col("price_out").alias(f"{name}_out"))
        return book, rates.select(F.col("model").alias(f"{name}_of"), F.col("topic").alias(f"{name}_topic"), F.col("rate").alias(f"{name}_rate"))

    (now, now_rates), (then, then_rates) = side("now"), side("other_model")
    for book, seen, name, pick in ((now, now_rates, "now", F.col("model") == F.col("now")),
                                   (then, then_rates, "other_model", F.col("model") != F.col("other_model"))):
        use = use.join(book, pick).join(seen, (F.col(name) == F.col(f"{name}_of")) & F.col("topic").eqNullSafe(F.col(f"{name}_topic")), "left")

    def cost(name: str):
        return F.sum(F.col("tokens_in") / 1e6 * F.col(f"{name}_in") + F.col("tokens_out") / 1e6 * F.col(f"{name}_out"))

    expected = F.when(F.count_if(F.col("other_model_rate").isNull()) == 0, F.sum(F.col("n") * F.col("other_model_rate")) / F.sum("n"))
    return use.groupBy("tenant", "model", "other_model").agg(
        F.sum("n").alias("traces"), cost("now").alias("cost_usd"), cost("other_model").alias("other_cost_usd"),
        (F.sum(F.col("n") * F.col("now_rate")) / F.sum("n")).alias("halluc_rate"), expected.alias("other_halluc_rate"))
