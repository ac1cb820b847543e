"""Registry of all predefined queries, keyed by name."""

import inspect

from saltwedge.plans import (
    analyser,
    files,
    master,
    runs,
    sheets,
    stations,
    streams,
    warehouse,
)

QUERIES = {
    name: query
    for module in (analyser, runs, files, sheets, master, warehouse, stations, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
