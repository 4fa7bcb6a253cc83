"""Weekly cohort retention and reactivation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltide.runtime import materialize


def compute_weekly_retention(ratings: DataFrame) -> DataFrame:
    """Compute ``cohort_users``, ``active_users`` and ``retention`` per cohort and week.

    Weeks start on Monday, and a user's cohort is their first active week. ``returned_users`` counts
    active users who came back after being inactive the previous week. From its first week on, a
    cohort has a row for every week in which any user was active. Rows with a null timestamp are
    ignored.

    Events are deduplicated to each user's distinct weeks before the shuffle, so high-volume users
    do not cause skew. The unpartitioned window is safe because it has one row per calendar week.
    """
    week_start = F.expr(
        "date_sub(date(rated_at), weekday(date(rated_at))) AS week_start"
    )
    user_weeks_df = ratings.filter("rated_at IS NOT NULL").select("user_id", week_start)
    per_user_df = user_weeks_df.groupBy("user_id").agg(
        F.expr("sort_array(collect_set(week_start)) AS weeks")
    )
    activity_df = per_user_df.selectExpr(
        "weeks[0] AS cohort_week",
        """inline(transform(weeks, (week, at) -> struct(
               week AS week_start, datediff(week, get(weeks, at - 1)) > 7 AS returns)))""",
    )
    counts_df = activity_df.groupBy("cohort_week", "week_start").agg(
        F.expr("count(*) AS active_users"),
        F.expr("count_if(returns) AS returned_users"),
    )
    counts_df = materialize(counts_df)
    cohort_size_expr = "sum(active_users) FILTER (WHERE cohort_week = week_start)"
    calendar_df = counts_df.groupBy("week_start").agg(
        F.expr(f"{cohort_size_expr} AS cohort_users")
    )
    current_and_later_weeks = F.collect_list("week_start").over(
        Window.orderBy(F.desc("week_start"))
    )
    cohort_grid_df = (
        calendar_df.withColumn("weeks", current_and_later_weeks)
        .filter("cohort_users IS NOT NULL")
        .selectExpr(
            "week_start AS cohort_week", "explode(weeks) AS week_start", "cohort_users"
        )
    )
    filled_df = cohort_grid_df.join(
        counts_df, ["cohort_week", "week_start"], "left"
    ).fillna(0)
    return filled_df.withColumn(
        "retention", F.col("active_users") / F.col("cohort_users")
    )
