"""Reference implementation of connected components in plain Python."""


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low_root, high_root = sorted(map(find, edge))
        parent[high_root] = low_root
    return {node: find(node) for node in nodes}
