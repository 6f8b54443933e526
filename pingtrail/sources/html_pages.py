"""Extracting the city list and route options from landed HTML pages.

Spark has no HTML reader, and `xpath` rejects ordinary HTML (unclosed tags), so
each page is parsed by the standard-library `html.parser` inside `mapInPandas`:
a small per-page helper, run in parallel over the page table. Everything after
extraction (newest page, ids, joins, checks) is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

# The aria-label of the city list on the site's home page, spaces included.
CITY_LIST_LABEL = " Список городов "
# The name of the route selector on a city's route page; option value 0 is a placeholder.
ROUTE_SELECT_NAME = "bus_id"
PLACEHOLDER_OPTION = "0"


class _CityListParser(HTMLParser):
    """Collects hrefs of `a.item` links inside the first div labelled as the city list."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found = False
        self.depth = 0  # div nesting depth inside the list; 0 when outside
        self.done = False
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        a = dict(attrs)
        if tag == "div":
            if self.depth > 0:
                self.depth += 1
            elif not self.found and a.get("aria-label") == CITY_LIST_LABEL:
                self.found = True
                self.depth = 1
        elif tag == "a" and self.depth > 0:
            classes = (a.get("class") or "").split()
            if "item" in classes and a.get("href") is not None:
                self.hrefs.append(a["href"])

    def handle_endtag(self, tag):
        if tag == "div" and self.depth > 0:
            self.depth -= 1
            if self.depth == 0:
                self.done = True


class _RouteSelectParser(HTMLParser):
    """Collects (value, text) of the options of the first select named `bus_id`."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found = False
        self.inside = False
        self.done = False
        self.options: list[tuple[str | None, str]] = []
        self._open: list[str] | None = None

    def _close_option(self):
        if self._open is not None:
            self.options[-1] = (self.options[-1][0], "".join(self._open))
            self._open = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        a = dict(attrs)
        if tag == "select":
            if not self.found and a.get("name") == ROUTE_SELECT_NAME:
                self.found = True
                self.inside = True
        elif tag == "option" and self.inside:
            self._close_option()
            self.options.append((a.get("value"), ""))
            self._open = []

    def handle_endtag(self, tag):
        if not self.inside:
            return
        if tag == "option":
            self._close_option()
        elif tag == "select":
            self._close_option()
            self.inside = False
            self.done = True

    def handle_data(self, data):
        if self._open is not None:
            self._open.append(data)

    def close(self):
        super().close()
        self._close_option()


def _city_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        found, names = [], []
        for html in pdf["html"]:
            p = _CityListParser()
            p.feed(html or "")
            p.close()
            found.append(p.found)
            names.append(p.hrefs)
        yield pd.DataFrame({"page_id": pdf["page_id"], "has_list": found, "hrefs": names})


def _route_options(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        found, opts = [], []
        for html in pdf["html"]:
            p = _RouteSelectParser()
            p.feed(html or "")
            p.close()
            found.append(p.found)
            opts.append([{"value": v, "text": t} for v, t in p.options])
        yield pd.DataFrame({"page_id": pdf["page_id"], "has_select": found, "options": opts})


def city_list_links(pages: DataFrame) -> DataFrame:
    """(page_id, has_list, hrefs): the city-list link targets of each home page, in page order."""
    return pages.select("page_id", "html").mapInPandas(
        _city_lists, "page_id long, has_list boolean, hrefs array<string>")


def route_select_options(pages: DataFrame) -> DataFrame:
    """(page_id, has_select, options array<struct<value, text>>) of each route page, in page order."""
    return pages.select("page_id", "html").mapInPandas(
        _route_options, "page_id long, has_select boolean, options array<struct<value:string,text:string>>")
