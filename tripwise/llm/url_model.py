"""Filter web addresses by rules, and the rest by character models of what the rules accept and reject.

Two Markov models give the probability of an address, one learned from the addresses that
a rule allows, one from those that a rule blocks.  A character is predicted from up to
:data:`ORDER` before it; each order is smoothed with the next lower one, by how many
different characters followed (Witten-Bell), so a context seen rarely or never leaves the
choice to a shorter one.  The difference of the log-likelihoods, per character, is the
score.  Counts of all addresses are gathered and looked up by Spark joins, so the models
may grow with the number of addresses.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.session import materialised

#: Characters before the predicted one that the longest context has.
ORDER = 4
#: An address is blocked if scores as low are this many times as frequent among rejected addresses as among accepted ones.
MIN_ODDS = 9
#: Parts into which hosts are dealt; the models that judge a host learn from the other parts.
FOLDS = 4
#: Width of the steps in which the limit is searched.
STEP = 0.01
#: Character runs that make up a larger share of all are joined by broadcast; there are at most as many as its inverse.
HOT_SHARE = 0.001

_START, _END = "\x02", "\x03"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Allows or blocks addresses on ``host`` and its subdomains whose path starts with ``path``."""

    allow: bool
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path, both empty if the address is null or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", into: str = "judged") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``allow`` in the struct ``into``.

    The longest fitting rule decides; of equally long ones the first.  ``rule`` is its host
    and path, or null.  Where none fits, an address is allowed unless its score shows it to
    be like the blocked ones (see :data:`MIN_ODDS`).  Scores are above 0 for addresses that
    look accepted.  The models that judge an address have not seen its host, or a site of which
    rules block one folder would be blocked as a whole.  A null address is judged as an empty
    one, repeated ones get the same result, and if rules allow or block nothing, all others are
    allowed.  An existing column ``into`` is replaced.
    """
    host, path = host_and_path(F.col("url"))
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    matches = [F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow"))) for r in ordered]
    rest_of_host, rest = _beyond_rules(F.col("host"), F.col("url"), rules)
    fold = F.pmod(F.xxhash64(rest_of_host), F.lit(FOLDS)).cast("int")
    kept = [c for c in pages.columns if c != into]
    rows = pages.select(F.struct(*kept).alias("row"), F.col(url).alias("url")).withColumns({"host": host, "path": path})
    rows = rows.withColumn("match", F.coalesce(*matches, F.lit(None).cast("struct<rule:string,allow:boolean>")))
    rows = rows.select("row", "host", "path", "match.*", fold.alias("fold"), F.concat(rest_of_host, rest).alias("text"), F.monotonically_increasing_id().alias("id"))
    rows = materialised(rows, "urls")

    scored = rows.join(materialised(scores(rows), "url-scores"), "id")
    limit = _limit(scored.where("allow is not null"))
    allowed = F.coalesce("allow", F.lit(True) if limit is None else F.col("score") >= limit)
    return scored.select("row.*", F.struct("host", "path", "rule", "score", allowed.alias("allow")).alias(into))


def _beyond_rules(host: Column, url: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """What the models read: the host without its top-level domain, and the address after as many folders as rules name, every digit as 0.

    If the models saw top-level domains and first folders, they would extend rules on these to all other sites.
    """
    folders = max((len(r.path.strip("/").split("/")) for r in rules if r.path.strip("/")), default=0)
    after_host = F.coalesce(F.regexp_extract(url, rf"(?s)^.*?://[^/?#]*(?:/[^/?#]*){{0,{folders}}}(.*)", 1), F.lit(""))
    plain = lambda c: F.translate(c, _UPPER + "123456789", _LOWER + "000000000")
    return plain(F.regexp_replace(host, r"\.[^.]*$", "")), plain(after_host)


def scores(rows: DataFrame) -> DataFrame:
    """``id`` and ``score`` of each row: the models' log-likelihood difference for its ``text``, per character.

    ``rows`` has ``id``, ``text``, ``allow`` (null where unknown) and ``fold``.  A row is judged by what
    is known from rows of other folds.
    """
    padded = F.concat(F.lit(_START * ORDER), "text", F.lit(_END))
    runs = F.transform(F.sequence(F.lit(1), F.length("text") + 1), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))
    seen = rows.select("id", "fold", "allow", F.explode(runs).alias("run"))
    known = [F.count_if((F.col("fold") == f) & (F.col("allow") == allow)) for allow in (True, False) for f in range(FOLDS)]
    counts = materialised(seen.groupBy("run").agg(F.count("*").alias("n"), F.array(*known[:FOLDS]).alias("accepted"), F.array(*known[FOLDS:]).alias("rejected")), "url-runs")

    ratios = materialised(_log_ratios(counts), "url-model")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    hot = F.broadcast(ratios.join(counts.where(F.col("n") > HOT_SHARE * total).select("run"), "run", "left_semi"))
    places = seen.select("id", "fold", "run")
    rare = places.join(hot, ["fold", "run"], "left_anti").join(ratios, ["fold", "run"])
    return places.join(hot, ["fold", "run"]).unionByName(rare).groupBy("id").agg(F.avg("ratio").alias("score"))


def _log_ratios(counts: DataFrame) -> DataFrame:
    """For each ``fold`` and ``run``: log of its last character's chance among accepted addresses over that among rejected ones."""
    others = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda a, b: a + b) - F.get(c, F.col("fold"))
    runs = counts.withColumn("fold", F.explode(F.array(*map(F.lit, range(FOLDS))))).select("fold", "run", others("accepted").alias("accepted"), others("rejected").alias("rejected"))
    shorter = None
    for length in range(1, ORDER + 2):
        level = runs.groupBy("fold", F.right("run", F.lit(length)).alias("run")).agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        same = Window.partitionBy("fold", F.left("run", F.lit(length - 1)))
        if shorter is None:
            level = level.withColumns({"p_accepted": 1 / F.count("*").over(same), "p_rejected": 1 / F.count("*").over(same)})
        else:
            level = level.withColumn("tail", F.right("run", F.lit(length - 1))).join(shorter, ["fold", "tail"])
        smoothed = {}
        for name in ("accepted", "rejected"):
            total, kinds, lower = F.sum(name).over(same), F.count_if(F.col(name) > 0).over(same), F.col(f"p_{name}")
            smoothed[f"p_{name}"] = F.when(total > 0, (F.col(name) + kinds * lower) / (total + kinds)).otherwise(lower)
        level = level.select("fold", "run", *[p.alias(name) for name, p in smoothed.items()])
        shorter = level.withColumnRenamed("run", "tail")
    return level.select("fold", "run", (F.log("p_accepted") - F.log("p_rejected")).alias("ratio"))


def _limit(known: DataFrame) -> float | None:
    """The score below which addresses are blocked, found on those that rules decide; none if scores do not tell them apart.

    The driver gets the number of addresses per step of the score; scores per character span a few thousand steps at most.
    """
    steps = known.groupBy(F.floor(F.col("score") / STEP).alias("step")).agg(F.count_if("allow").alias("accepted"), F.count_if(~F.col("allow")).alias("rejected"))
    table = sorted(steps.collect())
    all_accepted, all_rejected = sum(r["accepted"] for r in table), sum(r["rejected"] for r in table)
    accepted = rejected = 0
    limit = None
    for row in table:
        accepted, rejected = accepted + row["accepted"], rejected + row["rejected"]
        # one accepted address more than seen, so that a few rejected ones are no proof
        if rejected * (all_accepted + 1) >= MIN_ODDS * (accepted + 1) * all_rejected > 0:
            limit = (row["step"] + 1) * STEP
    return limit
