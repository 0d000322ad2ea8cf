"""Filter URLs by explicit allow and block rules, falling back to host reputation.

Trust is personalised PageRank from trusted seeds along links (Gyöngyi, Garcia-Molina and Pedersen,
2004), since good hosts rarely link to bad ones. Distrust is the same from blocked seeds along
reversed links (Krishnan and Raj, 2006), since a host that links to a bad host is suspect.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.llm.html_text import main_text_column
from kith.llm.propagation import personalised_pagerank
from kith.operators.joins import skew_join, with_group_size
from kith.operators.relational import aggregate_by, union_by_name
from kith.sources.scratch import delete_saved_tables, save

DAMPING = 0.85

# Bound on the total error across all scores, as a fraction of the threshold.
TOLERANCE = 0.01

# The distrust of a host that is a blocked seed's only referrer and links from 1/6 of its pages.
DISTRUST_THRESHOLD = 0.02

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host_and_path(pages: DataFrame, *extra_columns: Column | str) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    return pages.select(
        "page_id", _lower_ascii(host).alias("host"), path.alias("path"), *extra_columns
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for each row of ``pages`` (``page_id, url``).

    Each of ``rules`` (``verdict, host, path``) matches its host and all subdomains when its path is
    a prefix of the URL's path. The longest match wins, and block wins ties. If no rule matches,
    ``rule`` and ``verdict`` are null. Rules containing a null are ignored. A URL that is null or
    lacks ``://`` has an empty host and path. There is no limit on URL length or on the size of the
    rules table.
    """
    urls = _extract_host_and_path(pages)
    depths_expr = "sequence(1, size(split(host, '[.]')))"
    domains_expr = f"explode(transform({depths_expr}, n -> substring_index(host, '.', -n))) AS domain"
    valid_rules = rules.select(
        "verdict", _lower_ascii(F.col("host")).alias("domain"), "path"
    ).dropna()
    host_domains = urls.select("host").distinct().selectExpr("host", domains_expr)
    # A domain may have millions of rules but few distinct path lengths, so probe once per length.
    prefix_lengths = valid_rules.selectExpr(
        "domain", "length(path) AS length"
    ).distinct()
    probes = aggregate_by(
        skew_join(host_domains, prefix_lengths, "domain", "inner"),
        "host",
        probes="collect_list((domain, length))",
    )
    urls_with_probes = skew_join(
        urls.select("host", "path").distinct(), probes, "host", "inner"
    )
    prefixes = urls_with_probes.selectExpr("host", "path", "inline(probes)").selectExpr(
        "host", "path", "domain", "left(path, length) AS start"
    )
    matches = skew_join(
        prefixes,
        valid_rules.withColumnRenamed("path", "start").distinct(),
        ["domain", "start"],
        "inner",
    )
    longest_match_expr = (
        "max(struct(length(domain || start), verdict, domain || start AS rule))"
    )
    best_matches = aggregate_by(matches, ["host", "path"], winner=longest_match_expr)
    return skew_join(urls, best_matches, ["host", "path"]).select(
        "page_id", "host", "path", "winner.rule", "winner.verdict"
    )


def _count_syndicated_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return ``host, target, votes``, counting a host's pages with an article from the target.

    An article is attributed to the host with the highest fraction of unique articles among those
    that publish it, with ties broken by name. Hosts that copy content have few unique articles.
    """
    host_articles = aggregate_by(
        parsed_pages.filter("article IS NOT NULL"),
        ["article", "host"],
        votes="count(*)",
    )
    host_articles = save(with_group_size(host_articles, "article", "carriers"))
    unique_ratios = aggregate_by(
        host_articles, "host", own="count_if(carriers = 1) / count(*)"
    )
    syndicated = skew_join(
        host_articles.filter("carriers > 1"), unique_ratios, "host", "inner"
    )
    origins = aggregate_by(syndicated, "article", target="min(struct(-own, host)).host")
    return skew_join(host_articles, origins, "article", "inner").select(
        "host", "target", "votes"
    )


def build_host_graph(pages: DataFrame, reprint_weight: float = 1.0) -> DataFrame:
    """Return ``source, target, weight`` edges, weighted by the fraction of the source's ``pages``
    (``page_id, url, html``) that link to the target. Each page is read once, without truncation.

    A page whose main text originates from another host counts as ``reprint_weight`` links to it;
    0 skips text extraction. Page ids and their order do not affect the result. Null or empty pages
    have no links, duplicate rows each count, and pages without a host are ignored. Other columns
    are not read, and empty input returns no rows.
    """
    linked_hosts = F.regexp_extract_all("html", F.lit(_LINK_HOST_PATTERN), 1)
    columns = [
        F.array_distinct(F.transform(linked_hosts, _lower_ascii)).alias("targets")
    ]
    if reprint_weight:
        text = main_text_column("html")
        columns.append(F.when(text != "", F.xxhash64(text)).alias("article"))
    parsed_pages = save(
        _extract_host_and_path(pages, *columns).drop("page_id").filter("host != ''")
    )
    votes = parsed_pages.selectExpr("host", "explode(targets) AS target", "1D AS votes")
    if reprint_weight:
        reprints = _count_syndicated_pages(parsed_pages).withColumn(
            "votes", F.col("votes") * reprint_weight
        )
        votes = union_by_name(votes, reprints)
    links = aggregate_by(
        votes.filter("host != target"), ["host", "target"], votes="sum(votes)"
    )
    with_page_counts = skew_join(
        links, aggregate_by(parsed_pages, "host", pages="count(*)"), "host", "inner"
    )
    return with_page_counts.selectExpr(
        "host AS source", "target", "votes / pages AS weight"
    )


def seeds_from_rules(rule_results: DataFrame) -> DataFrame:
    """Return ``host, trusted`` for hosts where most pages get the same ``apply_rules`` verdict."""
    majority = "2 * count_if(verdict = '{}') > count(*)"
    host_flags = aggregate_by(
        rule_results,
        "host",
        trusted=majority.format("allow"),
        blocked=majority.format("block"),
    )
    return host_flags.filter("trusted OR blocked").drop("blocked")


def seeds_from_names(hosts: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    """Return blocked seeds (``host, trusted``) for ``hosts`` whose name contains a blocked word."""
    words = F.lit(list(blocked_words)).cast("array<string>")
    blocked_hosts = hosts.filter(F.arrays_overlap(F.split("host", "[^a-z]+"), words))
    return blocked_hosts.selectExpr("host", "false AS trusted").distinct()


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    threshold: float = DISTRUST_THRESHOLD,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``host, trust, distrust, verdict`` for hosts reachable from ``seeds``
    (``host, trusted``) via ``links`` (``source, target, weight``).

    A host is blocked if its distrust reaches ``threshold`` and exceeds its trust; ties are allowed.
    A link's weight caps the fraction of a score it propagates, so one stray link cannot block a
    host. Seed weights are not normalised by seed count, so the threshold is independent of the
    crawl. The total error across all scores is below ``tolerance * threshold``.

    Seeds keep their own verdict, and a seed listed as both trusted and blocked is blocked.
    Duplicate links count once, with their maximum weight. Rows with nulls, non-positive or
    non-finite weights, self-loops and empty hosts are ignored. Other columns are not read.
    """
    if not (0 < damping < 1 and tolerance > 0 and threshold > 0):
        raise ValueError(
            "the damping must lie between 0 and 1, tolerance and threshold above 0"
        )
    is_cross_host = "source != target AND '' NOT IN (source, target)"
    valid_links = links.filter(
        f"{is_cross_host} AND weight > 0 AND weight < double('inf')"
    )
    # Each host has two nodes: '+' for trust, and '-' for distrust, which follows reversed edges.
    edges = aggregate_by(
        valid_links, ["source", "target"], weight="double(max(weight))"
    ).selectExpr(
        "stack(2, '+' || source, '+' || target, '-' || target, '-' || source) AS (node, onward)",
        "weight",
    )
    valid_seeds = seeds.filter("host != '' AND trusted IS NOT NULL")
    seed_verdicts = save(aggregate_by(valid_seeds, "host", own="bool_and(trusted)"))
    seed_nodes = seed_verdicts.selectExpr(
        "if(own, '+', '-') || host AS node", "1D AS weight"
    )
    ranks = personalised_pagerank(
        edges, seed_nodes, damping, tolerance * threshold
    ).scores
    host_ranks = ranks.selectExpr(
        "substr(node, 2) AS host", "left(node, 1) AS side", "score"
    )
    trust, distrust = (f"sum(if(side = '{sign}', score, 0))" for sign in "+-")
    scores = aggregate_by(
        union_by_name(host_ranks, seed_verdicts),
        "host",
        trust=trust,
        distrust=distrust,
        own="max(own)",
    )
    is_allowed = f"coalesce(own, distrust < {threshold}D OR distrust <= trust)"
    reputation = save(
        scores.selectExpr("*", f"if({is_allowed}, 'allow', 'block') AS verdict").drop(
            "own"
        )
    )
    delete_saved_tables(seed_verdicts, ranks)
    return reputation


def classify_urls(rule_results: DataFrame, reputation: DataFrame) -> DataFrame:
    """Add a final verdict and the host's ``trust`` and ``distrust`` to each ``apply_rules`` row.

    If no rule matches, the host's verdict applies, and unknown hosts are allowed. Duplicate rows
    and null ids are passed through, other columns are not read, and empty input returns no rows.
    """
    hosts = reputation.selectExpr("host", "trust", "distrust", "verdict AS of_host")
    pages = rule_results.select("page_id", "host", "path", "rule", "verdict")
    return skew_join(pages, hosts, "host").selectExpr(
        *pages.columns[:-1],
        "coalesce(verdict, of_host, 'allow') AS verdict",
        "coalesce(trust, 0) AS trust",
        "coalesce(distrust, 0) AS distrust",
    )
