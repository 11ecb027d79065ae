"""The nine indicator queries as Spark SQL files over the star schema.

They read only warehouse tables (facts, dimensions), so they can be scheduled against
the catalog without the raw extracts.  ``KPI_FILES`` maps report names to files.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

KPI_FILES = {
}
