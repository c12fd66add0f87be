"""Default run parameters of the registered jobs.

The monthly job fires at 08:00 on the 1st of the following month, so the
default run reconciles December 2024 at 2025-01-01 08:00.
"""

PERIOD = "202412"
AS_OF = "2025-01-01 08:00:00"
RUN_ID = "cifras_202412_20250101_080000"
FOLIO_YEARS = (2023, 2024, 2025, 2026)
