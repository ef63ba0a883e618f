"""URL filter: rules on host and path, and a classifier for the addresses no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and path.  It is
trained from a small table of labelled addresses, so unwanted kinds of sites are recognised by
the way they are named.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.text import ASCII_UPPER
from churnlab.sources.tables import read_table

#: Host and path prefix of each rule, and what it decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
         "org/fr/": "allow"}
#: Labelled addresses to train from: invented sites, named the way such sites are.
BLOCKED_URLS = """
http://casino-royal.test/en/bonus http://www.best-casino.test/slots http://casino-spins.test/
http://win-jackpot.test/play http://www.poker-win.test/en/cash http://online-poker.test/rooms
http://bet-win.test/odds http://sportsbet365.test/live http://slots-win.test/free-spins
http://cheap-pills.test/viagra http://buy-cialis.test/order http://pharma-cheap.test/pills
http://xxx-videos.test/hot http://adult-cams.test/live http://free-porn.test/tube
http://sexy-dating.test/chat http://hot-singles.test/join http://escort-girls.test/city
http://free-crack-download.test/keygen http://warez-torrent.test/full http://serial-keys.test/
http://click-earn-money.test/fast http://easy-loan-win.test/apply http://crypto-doubler.test/x2
http://ads-server.test/banner http://track-clicks.test/pixel http://popup-ads.test/click
http://replica-watches.test/sale http://prize-winner.test/claim http://lottery-win.test/ticket
""".split()
ALLOWED_URLS = """
http://news.daily-herald.test/en/4711 http://www.city-library.test/catalogue/12
http://blog.gardening.test/en/tomatoes http://docs.software.test/manual/install.html
http://www.university.test/physics/lectures http://museum.test/fr/collection/88
http://recipes.kitchen.test/de/brot http://weather.test/forecast/berlin
http://m.railway.test/timetable?page=2 http://history.encyclopedia.test/en/rome
http://www.hospital.test/departments http://school.test/en/calendar/2024
http://forum.photography.test/thread/5121 http://science.journal.test/article/993
http://travel.guide.test/es/madrid http://www.parliament.test/debates/17
http://blog.mathematics.test/en/669 http://theatre.test/programme http://maps.test/en/2041
http://books.publisher.test/fr/5912.html http://www.orchestra.test/concerts/
http://birds.nature.test/en/8017 http://tools.workshop.test/de/1294/ http://farm.test/es/5340
http://the-theory.test/en/9623 http://www.other-nation.test/fr/7605 http://thonner.test/de/64
""".split()

N_GRAMS = (3, 4, 5)
FEATURES = 1 << 16
REGULARISATION = 0.01
#: The examples hold far more unwanted sites than the web does, so a half is not enough.
BLOCK_FROM = 0.75


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of an address; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, ASCII_UPPER, ASCII_UPPER.lower()), path


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and the start of the path."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return (host.eqNullSafe(domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + start)

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest_first])


def character_n_grams(host: Column, path: Column) -> Column:
    """All n-grams of host and path; those of the path are marked as such."""
    def grams(text: Column, n: int, mark: str) -> Column:
        last = F.greatest(F.length(text) - n + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last),
                           lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    padded = F.concat(F.lit("^"), host, F.lit("$"))
    return F.concat(*[grams(padded, n, "") for n in N_GRAMS], *[grams(path, n, "/") for n in N_GRAMS])


def judge_urls(pages: DataFrame, labelled: DataFrame, keep: Sequence[str], url_col: str = "url",
               rules: dict[str, str] = RULES) -> DataFrame:
    """The columns ``keep`` as a struct ``page``, with host, path, rule, verdict and ``p_block``.

    ``labelled`` has the columns ``url`` and ``blocked`` (0 or 1) and is small.  A rule decides
    where one fits, else the classifier, which blocks from ``BLOCK_FROM`` on.  NULL
    and malformed addresses have an empty host and path and are judged like others; repeated
    rows and columns of any name come through unchanged.
    """
    def described(df: DataFrame, url: Column, *others: Column) -> DataFrame:
        parts = host_and_path(url.cast("string"))
        return df.select(*others, parts[0].alias("host"), parts[1].alias("path")).withColumn(
            "grams", character_n_grams(F.col("host"), F.col("path")))

    examples = described(labelled, F.col("url"), F.col("blocked").cast("double").alias("label"))
    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(regParam=REGULARISATION, predictionCol="blocked"),
    ]).fit(examples.coalesce(1))
    urls = described(pages, F.col(f"`{url_col}`"),
                     F.struct(*[F.col(f"`{c}`") for c in keep]).alias("page"))
    rule = matching_rule(F.col("host"), F.col("path"), list(rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()])
    return model.transform(urls).withColumns({
        "rule": rule, "p_block": vector_to_array("probability")[1]}).select(
        "page", "host", "path", "rule", F.coalesce(by_rule, F.when(
            F.col("p_block") >= BLOCK_FROM, "block").otherwise("allow")).alias("verdict"), "p_block")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in table of labelled addresses."""
    return spark.createDataFrame([(url, 1) for url in BLOCKED_URLS]
                                 + [(url, 0) for url in ALLOWED_URLS], "url string, blocked int")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's address is allowed, by rule or by classifier."""
    judged = judge_urls(read_table(spark, folder, "pages"), labelled_urls(spark), ["page_id"])
    return judged.select("page.page_id", "host", "path", "rule", "verdict", "p_block")
