"""Allow or block pages by URL, using explicit rules first and naive Bayes on URL tokens second.

Names such as "bestcasinodeals" are segmented into words before scoring. This generalizes to unseen
hosts and avoids false positives on harmless names that contain a blocked word as a substring. Hosts
and paths are deduplicated first, so even a heavily skewed host is segmented and scored only once.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
)

from haberdash.functions.values import first_match, or_zero
from haberdash.llm.corpus import ascii_lower, null_to_empty
from haberdash.llm.segmentation import count_words, segment_names
from haberdash.operators.joins import flag_matching, lookup_join
from haberdash.sources.storage import materialize

# Words that mark a host as adult, gambling, pharmacy spam, piracy or advertising.
SEED_WORDS = (
    "adult",
    "escort",
    "porn",
    "sex",
    "xxx",
    "bets",
    "betting",
    "casino",
    "poker",
    "slots",
    "pills",
    "viagra",
    "torrent",
    "warez",
    "ads",
    "spam",
    "tracker",
)

# Minimum relative frequency assigned to each seed word in the segmentation lexicon.
_MIN_SEED_RATIO = 1e-4

_HTML_TAG_PATTERN = r"<[^<>]*+>"

# A name is a run of letters. All numbers are normalized to "0".
_NAME_PATTERN = "[a-z]+|0"


@dataclass(frozen=True)
class UrlModel:
    """Log-odds for blocking: a prior, and a `weight` per `field` ('host' or 'path') and `token`."""

    lexicon: DataFrame
    prior: float
    weights: DataFrame


def classify_urls(pages: DataFrame, rules: DataFrame, model: UrlModel) -> DataFrame:
    """Classify `pages` (page_id, url), returning page_id, host, path, rule, verdict and block_score.

    The host follows the first "://" and is ASCII-lowercased; the path ends before "?" or "#". Both
    are empty if the URL is null or has no "://". Duplicate rows are kept and get the same result.

    `rules` has columns verdict ('allow' or 'block'), host and path. A rule matches its host and all
    subdomains when its path is a prefix of the page's path. The longest match wins, and 'block'
    wins ties. A null path is treated as empty, and rules with a null verdict or host are ignored.
    If no rule matches, a page is blocked when block_score, the model's log-odds, is positive.
    Tokens not seen in training are ignored. Long names are segmented without truncation, and empty
    input produces empty output.
    """
    urls = materialize(pages.select("page_id", *_extract_host_and_path()))
    url_parts = _explode_url_parts(urls).distinct()
    scores = (
        lookup_join(
            _tokens(url_parts, model.lexicon),
            model.weights,
            ["field", "token"],
            "inner",
        )
        .groupBy("field", "part")
        .agg(F.sum("weight").alias("score"))
    )
    scores = materialize(scores)
    for field in ("host", "path"):
        field_scores = (
            scores.filter(col("field") == field)
            .drop("field")
            .toDF(field, f"{field}_score")
        )
        urls = lookup_join(urls, field_scores, field)

    hosts = url_parts.filter(col("field") == "host").select(col("part").alias("host"))
    matching_rules = F.filter("rules", lambda rule: col("path").startswith(rule.prefix))
    score = or_zero("host_score") + or_zero("path_score") + model.prior
    verdict = coalesce(
        "best.verdict", first_match((score > 0, "block"), otherwise="allow")
    )
    return (
        lookup_join(urls, _rules_by_host(hosts, rules), "host")
        .withColumn("best", array_max(matching_rules))
        .select("page_id", "host", "path", "best.rule", verdict, score)
        .toDF("page_id", "host", "path", "rule", "verdict", "block_score")
    )


def train_url_model(
    labelled_df: DataFrame, lexicon: DataFrame, smoothing: float = 1.0
) -> UrlModel:
    """Fit multinomial naive Bayes on the (url, blocked) rows that have a non-null label.

    Each token gets a pseudocount of `smoothing`, split between the classes in proportion to their
    sizes so that rare tokens are not biased towards the minority class. If either class has no
    tokens, all weights are zero and only the prior applies.
    """
    blocked = col("blocked")
    urls = materialize(
        labelled_df.filter(blocked.isNotNull()).select(
            blocked, *_extract_host_and_path()
        )
    )
    class_counts = count_if(blocked).alias("block"), count_if(~blocked).alias("allow")
    url_parts = (
        _explode_url_parts(urls, "blocked").groupBy("field", "part").agg(*class_counts)
    )
    class_sums = [or_zero(F.sum(label)).alias(label) for label in ("block", "allow")]
    token_counts = materialize(
        _tokens(url_parts, lexicon).groupBy("field", "token").agg(*class_sums)
    )

    block_urls, allow_urls = urls.agg(*class_counts).first()
    block_tokens, allow_tokens = token_counts.agg(*class_sums).first()
    weight = lit(0.0)
    if block_tokens and allow_tokens:
        epsilon = smoothing / (block_tokens + allow_tokens)
        likelihood_ratio = (col("block") / block_tokens + epsilon) / (
            col("allow") / allow_tokens + epsilon
        )
        weight = log(likelihood_ratio)
    prior = math.log((block_urls + 1) / (allow_urls + 1))
    return UrlModel(
        lexicon, prior, token_counts.select("field", "token", weight.alias("weight"))
    )


def bootstrap_url_model(
    pages: DataFrame,
    seed_words: Sequence[str] = SEED_WORDS,
    min_seed_count: int = 3,
    min_seed_ratio: float = 0.02,
) -> UrlModel:
    """Train a weakly supervised model on unlabelled pages (url, html) to classify unfetched URLs.

    A page is labelled as blocked if its text has at least `min_seed_count` seed words making up at
    least `min_seed_ratio` of its words, or if its segmented host contains a seed word. This lets
    the model learn URL tokens typical of such sites beyond the seed list. Pages with null html are
    labelled by host only. The lexicon is built from word counts over all page text.
    """
    texts = pages.select(
        "url",
        regexp_replace(null_to_empty("html"), _HTML_TAG_PATTERN, " ").alias("text"),
    )
    word_counts = materialize(count_words(texts))
    seed_pseudocount = (
        math.ceil(_MIN_SEED_RATIO * word_counts.agg(or_zero(F.sum("count"))).first()[0])
        + 1
    )
    seed_rows = [(word, seed_pseudocount) for word in seed_words]
    lexicon = materialize(
        word_counts.unionByName(
            pages.sparkSession.createDataFrame(seed_rows, "word string, count bigint")
        )
        .groupBy("word")
        .agg(F.max("count").alias("count"))
    )

    hosts = (
        _explode_url_parts(pages.select(_extract_host_and_path()))
        .filter(col("field") == "host")
        .distinct()
    )
    seed_hosts = _tokens(hosts, lexicon).filter(col("token").isin(*seed_words))
    blocked_by_text = _meets_keyword_threshold(
        seed_words, min_seed_count, min_seed_ratio
    ).alias("by_text")
    urls = texts.select("url", *_extract_host_and_path(), blocked_by_text)
    flagged_df = flag_matching(
        urls, seed_hosts.withColumnRenamed("part", "host"), "host", "by_host"
    )
    labelled_df = flagged_df.withColumn("blocked", col("by_text") | col("by_host"))
    return train_url_model(labelled_df, lexicon)


def _meets_keyword_threshold(
    keywords: Sequence[str], min_count: int, min_ratio: float
) -> Column:
    """Check whether keyword matches in `text` reach both `min_count` and `min_ratio` of its words."""
    keyword_pattern = "|".join(map(re.escape, keywords)) or "(?!)"
    match_count = regexp_count(
        "text", lit(rf"(?<!\p{{L}})(?i:{keyword_pattern})(?!\p{{L}})")
    )
    return (match_count >= min_count) & (
        match_count >= min_ratio * regexp_count("text", lit(r"\p{L}+"))
    )


def _extract_host_and_path() -> list[Column]:
    host, path = (
        regexp_extract(null_to_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def _explode_url_parts(urls: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot host and path into two (`field`, `part`) rows per URL."""
    return urls.unpivot(list(id_cols), ["host", "path"], "field", "part")


def _tokens(url_parts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tokenize `part` and explode to one row per `token`."""
    normalized = regexp_replace(ascii_lower("part"), "[0-9]+", "0")
    names = materialize(
        url_parts.withColumn(
            "name", explode(regexp_extract_all(normalized, lit(_NAME_PATTERN), 0))
        )
    )
    return (
        lookup_join(names, segment_names(names, lexicon), "name")
        .withColumn("token", explode("words"))
        .drop("name", "words")
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains, as structs that sort by precedence."""
    domain = ascii_lower("host")
    prefix = null_to_empty("path")
    rule = concat(domain, prefix)
    rule_struct = struct(
        length(rule), "verdict", rule.alias("rule"), prefix.alias("prefix")
    )
    domain_rules = rules.dropna(subset=["verdict", "host"]).select(
        domain.alias("domain"), rule_struct.alias("entry")
    )

    def count_labels(col_name: str) -> Column:
        return size(split(col_name, r"\."))

    max_depth = domain_rules.agg(F.max(count_labels("domain"))).first()[0] or 1
    depths = sequence(lit(1), least(count_labels("host"), lit(max_depth)))
    domain_suffixes = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    return (
        hosts.withColumn("domain", explode(domain_suffixes))
        .join(domain_rules, "domain")
        .groupBy("host")
        .agg(collect_set("entry").alias("rules"))
    )
