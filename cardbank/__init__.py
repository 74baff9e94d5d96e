"""Card-banking analytics on Spark.

Reports, keyed metrics, batch operations, change rules, scheduled jobs and
streaming rules for a bank's card business, expressed as DataFrame plans over
the card-banking tables (customers, accounts, cards, fees, payments, card
movements, loans, transfers and their lookups).
"""

from cardbank.session import build_session, scratch_dir
from cardbank.sources.tables import Tables

__all__ = ["build_session", "scratch_dir", "Tables"]
