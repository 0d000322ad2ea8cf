"""URL rules take precedence; trust and distrust match a dense linear solve. Hosts are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kith.llm import propagation, url_filter
from kith.llm.html_text import html_to_main_text
from kith.llm.queries import BLOCKED_HOST_WORDS, URL_RULES, url_verdicts
from kith.llm.tables import OPTIONAL_SCHEMAS
from kith.sources.scratch import save
from kith.sources.tables import get_table_path
from tests.llm.corpus import read_columns, text_of, add_conflicting_columns
from tests.support.compare import rows
from tests.support.networks import make_df
from tests.support.sessions import NO_BROADCAST_SETTINGS, configured, get_shuffle_sizes

PAGES_SCHEMA = "page_id bigint, url string, html string"
RULES_SCHEMA = "verdict string, host string, path string"
LINKS = "source string, target string, weight double"
SEEDS = OPTIONAL_SCHEMAS["host_seeds"]
EDGES = "node bigint, onward bigint, weight double"
STARTS = "node bigint, weight double"


def match_url_rule(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (domain + path_prefix, verdict)
        for verdict, domain, path_prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def solve_personalized_pagerank(
    weights: np.ndarray, seed_mask: np.ndarray, damping: float = 0.85
) -> np.ndarray:
    transitions = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    return np.linalg.solve(
        np.eye(len(transitions)) - damping * transitions.T, (1 - damping) * seed_mask
    )


def build_link_weight_matrix(pages: list[tuple], hosts: list[str]) -> np.ndarray:
    parsed_pages = [
        (match_url_rule(url)[0], html_to_main_text(html), html)
        for _, url, html in pages
    ]
    hosts_by_text = defaultdict(set)
    texts_by_host = defaultdict(set)
    for host, text, _ in parsed_pages:
        hosts_by_text[text].add(host)
        texts_by_host[host].add(text)
    unique_ratio = {
        host: np.mean([len(hosts_by_text[t]) == 1 for t in texts_by_host[host]])
        for host in texts_by_host
    }
    weights = np.zeros((len(hosts), len(hosts)))
    page_counts = Counter(host for host, *_ in parsed_pages)
    for host, text, html in parsed_pages:
        origin_host = min(
            hosts_by_text[text],
            key=lambda candidate: (-unique_ratio[candidate], candidate),
        )
        linked_hosts = set(re.findall('href="http://([^/]+)', html))
        for target in [origin_host, *linked_hosts]:
            weights[hosts.index(host), hosts.index(target)] += (
                target != host
            ) / page_counts[host]
    return weights


def assert_matches_dense_solution(
    actual: list[tuple], pages: list[tuple], seeds: dict[str, bool]
) -> None:
    hosts = sorted({match_url_rule(url)[0] for _, url, _ in pages})
    weights = build_link_weight_matrix(pages, hosts)
    trust = solve_personalized_pagerank(
        weights, np.array([seeds.get(host) is True for host in hosts])
    )
    distrust = solve_personalized_pagerank(
        weights.T, np.array([seeds.get(host) is False for host in hosts])
    )
    for row, (page_id, url, _) in zip(actual, sorted(pages), strict=True):
        host, path, rule, verdict = match_url_rule(url)
        host_trust = trust[hosts.index(host)]
        host_distrust = distrust[hosts.index(host)]
        link_verdict = (
            "allow"
            if seeds.get(host, host_distrust < 0.02 or host_distrust <= host_trust)
            else "block"
        )
        assert row[:5] == (page_id, host, path, rule, verdict or link_verdict)
        assert row[5:] == pytest.approx((host_trust, host_distrust), abs=2e-4)


def test_sample_page_verdicts_match_rules_and_dense_solution(spark, medium_dir):
    pages = read_columns(medium_dir, "pages", "page_id", "url", "html")
    verdicts_by_host = {}
    seeds = {}
    for _, url, _ in pages:
        verdicts_by_host.setdefault(match_url_rule(url)[0], []).append(
            match_url_rule(url)[3]
        )
    for host, verdicts in verdicts_by_host.items():
        if set(re.split("[^a-z]", host)) & set(BLOCKED_HOST_WORDS):
            seeds[host] = False
        elif 2 * max(verdicts.count("allow"), verdicts.count("block")) > len(verdicts):
            seeds[host] = verdicts.count("allow") > verdicts.count("block")
    actual = rows(url_verdicts(spark, medium_dir))
    assert_matches_dense_solution(actual, pages, seeds)
    assert {row[4] for row in actual if row[3] is None} == {"allow", "block"}


@pytest.mark.parametrize("numbering", [1, -1])
def test_explicit_seeds_detect_link_farm_regardless_of_page_id_order(
    spark, tmp_path, numbering
):
    rng, pages = np.random.default_rng(2), []
    for n in range(400):
        host = n % 40
        target = rng.integers(30, 34) if host >= 30 or n == 7 else rng.integers(30)
        html = f'<nav><a href="http://h{target}.test/">x</a></nav><p>Story {rng.integers(9000)}'
        pages.append((n * numbering, f"http://h{host}.test/{n}", html))
    seeds = {"h0.test": True, "h1.test": True, "h30.test": False, "h31.test": False}
    for name, schema, input_rows in [
        ("pages", PAGES_SCHEMA, pages),
        ("host_seeds", SEEDS, seeds.items()),
    ]:
        make_df(spark, schema, input_rows).write.parquet(
            get_table_path(str(tmp_path), name)
        )
    actual = rows(url_verdicts(spark, str(tmp_path)))
    assert_matches_dense_solution(actual, pages, seeds)
    assert {row[1] for row in actual if row[4] == "block"} == {
        f"h{n}.test" for n in range(30, 40)
    }


def test_apply_rules_handles_edge_case_urls_and_rules(spark):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://a.org",
            "http://a.org?x=/",
            "http://org/",
        ),
        *(
            "HTTP://A.Example.ORG/es/x",
            "http://notexample.org/es/",
            "http://example.org/ES/",
        ),
        *(
            "http://example.org/en/19#x",
            "http://a.com:80/de/",
            "http://É.com/de/\nb?c://d",
        ),
        f"http://{'a.' * 5000}com/fr/{'b' * 100_000}",
    ]
    page_rows = [
        (None, urls[7], None),
        *[(n, url, None) for n, url in enumerate(urls)] * 2,
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, page_rows), "host", "path", "rule", "verdict"
    )
    edge_case_rules = [
        ("allow", "com", "/de/"),
        ("block", None, "/"),
        (None, "org", "/es/"),
    ]
    result_df = url_filter.apply_rules(
        pages_df, make_df(spark, RULES_SCHEMA, [*URL_RULES, *edge_case_rules] * 2)
    )
    assert rows(result_df) == [
        (n, *match_url_rule(url))
        for n, url, _ in [page_rows[0], *sorted(page_rows[1:])]
    ]


def test_trust_and_distrust_solve_the_pagerank_equations(spark):
    adjacency = np.random.default_rng(1).random((30, 30)) < 0.1
    link_rows = [
        (f"h{a}", f"h{b}", weight)
        for a, b in np.argwhere(adjacency)
        for weight in (1, 0.5, 1)
    ]
    link_rows += [("h0", None, 1), ("", "h2", 1)]
    link_rows += [("h0", "h9", weight) for weight in (None, -1, np.nan, np.inf)]
    seeds = [
        ("h0", True),
        ("h1", True),
        ("h2", False),
        ("h2", True),
        (None, True),
        ("h4", None),
    ]
    input_dfs = make_df(spark, LINKS, link_rows), make_df(spark, SEEDS, seeds)
    reputation_df = url_filter.compute_host_reputation(
        *input_dfs, damping=0.5, tolerance=1e-4
    )
    scores = {row.host: (row.trust, row.distrust) for row in reputation_df.collect()}
    np.fill_diagonal(adjacency, False)
    for column, (edges, seed_ids) in enumerate(
        [(adjacency, [0, 1]), (adjacency.T, [2])]
    ):
        actual = [scores.get(f"h{host}", (0, 0))[column] for host in range(30)]
        assert actual == pytest.approx(
            solve_personalized_pagerank(edges, np.isin(range(30), seed_ids), 0.5),
            abs=2e-6,
        )


def test_pagerank_converges_quickly_on_cyclic_graph_with_split_hub(spark):
    adjacency = np.random.default_rng(3).random((300, 300)) < 0.03
    adjacency[0] = adjacency[:, 0] = True
    edges_df = make_df(
        spark, EDGES, [(*pair, 1) for pair in np.argwhere(adjacency).tolist()]
    )
    seeds_df = make_df(spark, STARTS, [(n, 1) for n in range(20)])
    scores_df, iterations = propagation.personalised_pagerank(
        edges_df, seeds_df, 0.85, 2e-4, part_edges=200
    )
    errors = [score for _, score in rows(scores_df)] - solve_personalized_pagerank(
        adjacency, np.arange(300) < 20
    )
    # Plain power iteration would need 71 iterations for a seed weight of 20 to decay below tolerance.
    assert np.abs(errors).sum() < 2e-4 and iterations <= 15


def test_propagate_step_does_not_shuffle_edges(spark):
    columns = (
        "id % 9 AS node",
        "0L AS part",
        "id % 7 AS onward",
        "id / 9 AS share",
        "1L AS parts",
    )
    frontier_df = spark.range(9).selectExpr("id AS node", "1L AS parts", "1D AS weight")
    with configured(
        spark, NO_BROADCAST_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        edges_df = save(spark.range(100_000).selectExpr(*columns))
        edges_df = edges_df.repartition(3, "node", "part").persist()
        assert (
            sum(get_shuffle_sizes(propagation.propagate_step(edges_df, frontier_df)))
            < 10_000
        )
        edges_df.unpersist()


def test_isolated_seeds_do_not_affect_scores_or_verdicts(spark):
    links_df = make_df(spark, LINKS, [("z", "a", 1), ("a", "b", 1), ("b", "casino", 1)])

    def get_chain_reputation(num_isolated_seeds: int) -> list[tuple]:
        seeds = [
            ("casino", False),
            *((f"h{n}.org", True) for n in range(num_isolated_seeds)),
        ]
        reputation_df = url_filter.compute_host_reputation(
            links_df, make_df(spark, SEEDS, seeds)
        )
        return rows(reputation_df.filter("host NOT LIKE '%.org'"))

    with_isolated_seeds = get_chain_reputation(1000)
    assert [row[3] for row in with_isolated_seeds] == ["block"] * 4
    assert with_isolated_seeds == get_chain_reputation(0)


def get_host_verdicts(spark, page_rows: list[tuple]) -> dict:
    pages_df = add_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, page_rows), "source", "target", "article", "trust"
    )
    rules_df = make_df(
        spark, RULES_SCHEMA, [("allow", "good.test", "/"), ("block", "bad.test", "/")]
    )
    rule_verdicts_df = url_filter.apply_rules(pages_df, rules_df)
    name_seeds_df = url_filter.seeds_from_names(rule_verdicts_df, ["spam"])
    seeds_df = url_filter.seeds_from_rules(rule_verdicts_df).union(name_seeds_df)
    reputation_df = url_filter.compute_host_reputation(
        url_filter.build_host_graph(pages_df), seeds_df
    )
    return dict(
        url_filter.classify_urls(rule_verdicts_df, reputation_df)
        .select("host", "verdict")
        .collect()
    )


def test_host_linking_to_blocked_host_is_blocked_unless_linked_from_trusted_host(spark):
    article = "<p>Short.</p>"
    cases = {
        "good.test": ("<a href='//critic.test/'>", "allow"),
        "bad.test": (f"{article}<a href=http://victim.test>", "block"),
        "promoter.test": ('<A class=x HREF="https://BAD.test/x">', "block"),
        "feeder.test": ("<a href='http://promoter.test?x'>", "block"),
        "critic.test": ("<a href='http://bad.test'>", "allow"),
        "victim.test": ("<a data-href='http://bad.test' href='/bad.test'>", "allow"),
        "copier.test": (article, "block"),
        "spam-4-u.test": (None, "block"),
        "spamalot.test": ("", "allow"),
    }
    pages = [
        (n, f"http://{host}/", html)
        for n, (host, (html, _)) in enumerate(cases.items())
    ]
    assert get_host_verdicts(spark, pages) == {
        host: verdict for host, (_, verdict) in cases.items()
    }


@pytest.mark.parametrize("reprint_weight", [0, 0.5])
def test_build_host_graph_handles_edge_case_pages(spark, reprint_weight):
    html = f"<p>{text_of(1, 50_000)}<nav><a href=//B.test>b</a><a href=//b.test/2>b</a></nav>"
    page_rows = [
        *[(1, "x://a.test", html)] * 2,
        (None, "x://a.test", None),
        (2, "x://a.test", ""),
    ]
    page_rows += [
        (3, None, html),
        (4, "x://c.test", ""),
        (5, "x://c.test", html.split("<nav>")[0]),
    ]
    edges_df = url_filter.build_host_graph(
        add_conflicting_columns(make_df(spark, PAGES_SCHEMA, page_rows), "votes"),
        reprint_weight,
    )
    reprint_edges = [("c.test", "a.test", 0.25)] if reprint_weight else []
    assert rows(edges_df) == [("a.test", "b.test", 0.5), *reprint_edges]


def test_empty_input_returns_no_verdicts(spark):
    assert get_host_verdicts(spark, []) == {}
