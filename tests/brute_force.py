"""Brute-force reference implementations for Spark jobs that cannot be expressed in SQL."""

import gzip
import io
import re
import zlib
from collections import Counter, defaultdict
from http.client import parse_headers
from itertools import combinations

PADDING = "".join(map(chr, range(0x21)))


def vertices(edges) -> list:
    return sorted({vertex for edge in edges for vertex in edge})


def successors(edges) -> dict:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return adjacency


def reverse_edges(edges) -> list:
    return [(target, source) for source, target in edges]


def neighbours(edges) -> dict:
    return successors([*edges, *reverse_edges(edges)])


def distances(adjacency: dict, start) -> dict:
    hops, queue = {start: 0}, [start]
    for vertex in queue:
        for neighbour in adjacency[vertex]:
            if neighbour not in hops:
                hops[neighbour] = hops[vertex] + 1
                queue.append(neighbour)
    return hops


def pagerank(nodes, edges, seeds, iterations=20) -> list:
    adjacency = successors(edges)
    teleport = {node: 1 / len(seeds) if node in seeds else 0.0 for node in nodes}
    scores = teleport
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not adjacency[node])
        contributions = {node: dangling_mass * teleport[node] for node in nodes}
        for source, target in edges:
            contributions[target] += scores[source] / len(adjacency[source])
        scores = {
            node: 0.15 * teleport[node] + 0.85 * contributions[node] for node in nodes
        }
    return list(scores.items())


def hits(edges, iterations=10) -> list:
    hubs = Counter({source: 1.0 for source, _ in edges})
    authorities = Counter()
    for _ in range(iterations):
        authorities, new_hubs = Counter(), Counter()
        for source, target in edges:
            authorities[target] += hubs[source]
        for source, target in edges:
            new_hubs[source] += authorities[target]
        hubs = _normalize_scores(new_hubs)
        authorities = _normalize_scores(authorities)
    scores_by_kind = {"hub": hubs, "authority": authorities}
    return [
        (kind, node, score)
        for kind, scores in scores_by_kind.items()
        for node, score in scores.items()
    ]


def _normalize_scores(scores: Counter) -> dict:
    total = scores.total()
    return {node: score / total for node, score in scores.items()}


def _with_sizes(labels: dict) -> list:
    sizes = Counter(labels.values())
    return [(vertex, label, sizes[label]) for vertex, label in labels.items()]


def components(edges) -> list:
    adjacency, labels = neighbours(edges), {}
    for vertex in vertices(edges):
        if vertex not in labels:
            labels |= dict.fromkeys(distances(adjacency, vertex), vertex)
    return _with_sizes(labels)


def strong_components(edges) -> list:
    forward = successors(edges)
    backward = successors(reverse_edges(edges))
    labels = {}
    for vertex in vertices(edges):
        if vertex not in labels:
            members = (
                distances(forward, vertex).keys() & distances(backward, vertex).keys()
            )
            labels |= dict.fromkeys(members, vertex)
    rows = _with_sizes(labels)
    _, core = min(((-size, label) for _, label, size in rows), default=(0, None))
    regions = dict.fromkeys(distances(forward, core), "out")
    regions |= {
        vertex: "core" if vertex in regions else "in"
        for vertex in distances(backward, core)
    }
    return [(*row, regions.get(row[0], "other")) for row in rows]


def nearest_origins(edges, origins) -> list:
    adjacency = successors(edges)
    hops_by_origin = {origin: distances(adjacency, origin) for origin in origins}
    return [
        (
            vertex,
            *min(
                ((d[vertex], o) for o, d in hops_by_origin.items() if vertex in d),
                default=(None, None),
            ),
        )
        for vertex in vertices(edges)
    ]


def harmonic_centralities(edges) -> dict:
    predecessors = successors(reverse_edges(edges))
    return {
        vertex: sum(
            1 / hops for hops in distances(predecessors, vertex).values() if hops
        )
        for vertex in vertices(edges)
    }


def triangles(edges) -> list:
    adjacency, rows = neighbours(edges), []
    for vertex in vertices(edges):
        is_closed = [b in adjacency[a] for a, b in combinations(adjacency[vertex], 2)]
        rows.append(
            (
                vertex,
                len(adjacency[vertex]),
                sum(is_closed),
                sum(is_closed) / max(len(is_closed), 1),
            )
        )
    return rows


def core_numbers(edges) -> list:
    adjacency, rows, k = neighbours(edges), [], 0
    remaining = set(adjacency)
    while remaining:
        low_degree = {
            vertex for vertex in remaining if len(adjacency[vertex] & remaining) <= k
        }
        rows += [(vertex, len(adjacency[vertex]), k) for vertex in low_degree]
        remaining -= low_degree
        k += not low_degree
    return rows


def communities(edges, iterations=10) -> list:
    adjacency = neighbours(edges)
    labels = {vertex: vertex for vertex in adjacency}
    for _ in range(iterations):
        votes = {
            vertex: Counter(labels[voter] for voter in adjacency[vertex] | {vertex})
            for vertex in adjacency
        }
        labels = {
            vertex: max(sorted(counts), key=counts.get)
            for vertex, counts in votes.items()
        }
    return _with_sizes(labels)


def area_under_roc(scores_and_labels) -> float:
    """Compute ROC AUC from (score, label) pairs, counting ties as 0.5."""
    positive = Counter(score for score, label in scores_and_labels if label)
    negative = Counter(score for score, label in scores_and_labels if not label)
    u_statistic = sum(
        m * n * ((a > b) + (a == b) / 2)
        for a, m in positive.items()
        for b, n in negative.items()
    )
    return u_statistic / (positive.total() * negative.total())


def read_wat_file(path: str, content: bytes) -> tuple[str, list[tuple[dict, str]]]:
    """Return a WAT file's status and, if the file is valid, each record's headers and body."""
    if not re.search(r"segments/[^/]+/wat/[^/]+\.wat\.gz$", path):
        return "ignored", []
    if not content:
        return "empty", []
    try:
        stream = io.BytesIO(gzip.decompress(content))
    except (OSError, EOFError, zlib.error):
        return "bad_gzip", []
    records = []
    while version := stream.readline():
        headers = dict(parse_headers(stream).items())
        body = stream.read(int(headers.get("Content-Length") or 0))
        if version != b"WARC/1.0\r\n" or stream.read(4) != b"\r\n\r\n":
            return "bad_record", []
        decoded_headers = {
            name: value.encode("latin-1").decode() for name, value in headers.items()
        }
        records.append((decoded_headers, body.decode()))
    return "ok", records


def resolve(base: str, reference: str) -> str:
    """Resolve a URL reference against a base URL, following RFC 3986."""
    url_pattern = re.compile(r"([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?")
    base_parts, ref_parts = (
        list(url_pattern.match(url.strip(PADDING)).groups(""))
        for url in (base, reference)
    )
    if not any(ref_parts[:3]):
        return "".join(base_parts[:3]) + (ref_parts[3] or base_parts[3])
    if not any(ref_parts[:2]):
        base_dir = (
            ""
            if ref_parts[2].startswith("/")
            else base_parts[2].rpartition("/")[0] + "/"
        )
        ref_parts[1:3] = base_parts[1], base_dir + ref_parts[2]
    path = ""
    for segment in re.findall("/[^/]*", re.sub(r"(/\.\.?)\Z", r"\1/", ref_parts[2])):
        path = {"/.": path, "/..": path.rpartition("/")[0]}.get(segment, path + segment)
    return (ref_parts[0] or base_parts[0]) + ref_parts[1] + path + ref_parts[3]


def site_audit(live_pages) -> list[tuple]:
    """Return (host, path with query, inlink count, click depth) per page from (URL, links) pairs."""
    url_pattern = r"(?i:https?|ftp)://(?:[^/?#@]*@)?(\[[\da-fA-F:.]+]|[^/?#@:[]+)(?::\d*)?(?![^/?#])"

    def to_page_key(url: str) -> tuple[str, str] | None:
        match = re.match(url_pattern + "/?([^#]*)", url.strip(PADDING))
        return match and (match[1].lower(), "/" + match[2])

    inlinks = {to_page_key(url): set() for url, _ in live_pages}
    for url, links in live_pages:
        for target in (to_page_key(resolve(url, link)) for link in links or ()):
            if (
                target in inlinks
                and target != to_page_key(url)
                and target[0] == to_page_key(url)[0]
            ):
                inlinks[target].add(to_page_key(url))
    depths, frontier, depth = {}, {page for page in inlinks if page[1] == "/"}, 0
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier = {
            page for page in inlinks.keys() - depths.keys() if inlinks[page] & frontier
        }
        depth += 1
    return [(*page, len(inlinks[page]), depths.get(page)) for page in inlinks]
