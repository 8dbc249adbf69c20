"""Persist a trip table's cleaning options alongside it for use by all later loads."""

from __future__ import annotations

import json
from dataclasses import asdict
from datetime import datetime

from tripmill.functions.calendar import TimeRange
from tripmill.plans.cleaning import DEFAULT_OPTIONS, CleaningOptions
from tripmill.services import Service
from tripmill.sources.files import VersionedText
from tripmill.sources.warehouse import Warehouse


class OptionsMismatchError(ValueError):
    """Raised when a load requests options that differ from the table's stored options."""


class TableOptions:
    """Stores a table's cleaning options as JSON in the warehouse folder `{service}_options`."""

    def __init__(self, warehouse: Warehouse, service: Service) -> None:
        self._text = VersionedText(
            warehouse.spark, f"{warehouse.location}/{service.name}_options"
        )
        self._table = service.table

    def read(self) -> CleaningOptions | None:
        """Return the table's stored options, or None before its first load."""
        if (text := self._text.read()) is None:
            return None
        stored = json.loads(text)
        seasons = tuple(
            TimeRange(label, *map(datetime.fromisoformat, bounds))
            for label, *bounds in stored.pop("seasons")
        )
        return CleaningOptions(seasons, **stored)

    def check(self, requested: CleaningOptions | None) -> CleaningOptions | None:
        """Return the stored options, if any. Raise `OptionsMismatchError` if `requested` differs."""
        stored = self.read()
        if stored and requested:
            old = json.loads(_to_json(stored))
            new = json.loads(_to_json(requested))
            if mismatched_fields := [name for name in old if old[name] != new[name]]:
                raise OptionsMismatchError(
                    f"{self._table} has other {' and '.join(mismatched_fields)}"
                )
        return stored

    def settle(self, requested: CleaningOptions | None) -> CleaningOptions:
        """Resolve a load's options. The first load persists them; later loads cannot change them."""
        if (options := self.check(requested)) is None:
            options = requested or DEFAULT_OPTIONS
            self.record(options)
        return options

    def record(self, options: CleaningOptions) -> None:
        self._text.write(_to_json(options))


def _to_json(options: CleaningOptions) -> str:
    return json.dumps(asdict(options), default=datetime.isoformat)
