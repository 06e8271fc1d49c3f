"""Reusable DataFrame operators: joins with a size check, top-n, integrity checks, gaps and
sessions, connected components, reshaping, id numbering and state tables."""
