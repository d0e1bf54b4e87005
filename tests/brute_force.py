"""Brute-force reference implementations for verifying the library's results."""

import gzip
import zlib
from collections import defaultdict


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def shortest_path_lengths(source, adjacency):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node].difference(distances):
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def find_components(edges):
    adjacency = build_adjacency(edges)
    unvisited = set(adjacency)
    while unvisited:
        component = set(shortest_path_lengths(unvisited.pop(), adjacency))
        unvisited -= component
        yield component


def try_decompress(content):
    """Return the decompressed bytes, or None if the content is not complete, valid gzip."""
    try:
        return gzip.decompress(content) if content else None
    except (OSError, EOFError, zlib.error):
        return None


def area_under_curve(scores_and_labels):
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if not label]
    u_statistic = sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
    return u_statistic / len(positives) / len(negatives)
