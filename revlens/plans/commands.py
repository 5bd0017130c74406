"""Command scripts: run each script's lines in order, one report per command.

A script line is one of

    rank
    recommend [user]
    evolutionY from to product...      (a bound that is not a number is open)
    evolutionM year product...
    helpfulness [threshold] [limit]

Lines are tokenised and checked with Spark expressions over the whole
``command_lines`` table; the checked commands (a handful of rows, not data)
are then run in script and line order, each as a distributed report job that
writes one CSV file. Identical commands share one report. The result is a log
with one row per line: ``script, line_no, command, status ('ok', 'invalid',
'failed' or 'skipped'), message, report, n_rows``.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans import reports

LOG_SCHEMA = (
    "script string, line_no int, command string, status string, message string, "
    "report string, n_rows long"
)

_DIGITS = r"^[0-9]+$"
_INT = r"^[+-]?[0-9]+$"


def parse_commands(lines: DataFrame) -> DataFrame:
    """Tokenise and check every script line.

    Adds ``tokens``, ``op`` and ``problem`` (null for a valid command, else
    why it is rejected; blank lines get ``blank``).
    """
    tokens = F.filter(F.split(F.trim(F.regexp_replace("line", r"\s", " ")), " +"), lambda t: t != "")
    op = F.get(tokens, 0)
    n = F.size(tokens)
    t1, t2 = F.get(tokens, 1), F.get(tokens, 2)
    problem = (
        F.when(n == 0, F.lit("blank"))
        .when(op == "rank", F.lit(None))
        .when(op == "recommend", F.lit(None))
        .when((op == "evolutionY") & (n < 4), F.lit("evolutionY needs two bounds and a product"))
        .when(op == "evolutionY", F.lit(None))
        .when((op == "evolutionM") & (n < 3), F.lit("evolutionM needs a year and a product"))
        .when((op == "evolutionM") & ~t1.rlike(_DIGITS), F.lit("evolutionM needs its year as a number"))
        .when(op == "evolutionM", F.lit(None))
        .when(
            (op == "helpfulness")
            & ((n > 1) & ~F.coalesce(t1.rlike(_INT), F.lit(False))
               | (n > 2) & ~F.coalesce(t2.rlike(_INT), F.lit(False))),
            F.lit("threshold and limit must be integers"),
        )
        .when(
            (op == "helpfulness")
            & ((n > 1) & t1.try_cast("int").isNull()
               | (n > 2) & F.coalesce(t2.try_cast("int") < 0, F.lit(True))),
            F.lit("threshold or limit out of range"),
        )
        .when(op == "helpfulness", F.lit(None))
        .otherwise(F.lit("unknown command"))
    )
    return lines.withColumn("tokens", tokens).withColumn("op", op).withColumn("problem", problem)


def year_bound(token: str) -> int | None:
    return int(token) if token.isdigit() else None


def _seed(script: str, line_no: int) -> int:
    return zlib.crc32(f"{script}:{line_no}".encode())


def _run(reviews: DataFrame, tokens: list[str], out_dir: str, seed: int) -> tuple[str, DataFrame, str]:
    op = tokens[0]
    if op == "rank":
        path = f"{out_dir}/best-products.csv"
        return path, reports.rank_report(reviews, path), "ranked products"
    if op == "recommend":
        if len(tokens) > 1:
            user = tokens[1]
            path = f"{out_dir}/recommended-to-{user}.csv"
            return path, reports.recommend_report(reviews, user, path), f"recommendations for {user}"
        path = f"{out_dir}/recommended-to-random-user-{seed}.csv"
        rows = reports.recommend_random_user(reviews, path, seed=seed)
        return path, rows, "recommendations for a random user"
    if op == "evolutionY":
        begin, end, products = year_bound(tokens[1]), year_bound(tokens[2]), tokens[3:]
        folder = f"{out_dir}/{'-'.join(products)}"
        rows, path = reports.yearly_trend_report(reviews, products, folder, begin, end)
        return path, rows, "scores by year"
    if op == "evolutionM":
        year, products = int(tokens[1]), tokens[2:]
        path = f"{out_dir}/{'-'.join(products)}/scores-by-month-{year}.csv"
        return path, reports.monthly_trend_report(reviews, products, year, path), f"months of {year}"
    threshold = int(tokens[1]) if len(tokens) > 1 else 0
    limit = int(tokens[2]) if len(tokens) > 2 else 20
    path = f"{out_dir}/helpful-users-above-{threshold}-first-{limit}.csv"
    rows = reports.helpfulness_report(reviews, path, threshold, limit)
    return path, rows, f"users above {threshold}"


def run_command_script(
    spark: SparkSession, lines: DataFrame, reviews: DataFrame, out_dir: str
) -> DataFrame:
    """Run every script's lines in order; returns the log of what each line did."""
    checked = (
        parse_commands(lines)
        .select("script", "line_no", "line", "tokens", "problem")
        .orderBy("script", "line_no")
        .collect()
    )
    log, done = [], {}
    for row in checked:
        command = " ".join(row["tokens"])
        if row["problem"] == "blank":
            log.append((row["script"], row["line_no"], command, "skipped", "blank line", None, None))
            continue
        if row["problem"] is not None:
            log.append((row["script"], row["line_no"], command, "invalid", row["problem"], None, None))
            continue
        random_user = row["tokens"] == ["recommend"]
        key = command if not random_user else f"{command}#{row['script']}:{row['line_no']}"
        try:
            if key not in done:
                path, rows, note = _run(
                    reviews, list(row["tokens"]), out_dir, _seed(row["script"], row["line_no"])
                )
                done[key] = (path, rows.count(), note)
            path, n_rows, note = done[key]
            log.append((row["script"], row["line_no"], command, "ok", note, path, n_rows))
        except ValueError as err:
            log.append((row["script"], row["line_no"], command, "failed", str(err), None, None))
    return spark.createDataFrame(log, LOG_SCHEMA)
