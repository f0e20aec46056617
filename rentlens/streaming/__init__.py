"""Structured Streaming jobs over the rental and payment feeds.

Every job reads its feed with ``readStream`` in micro-batches, keeps its
progress in a checkpoint folder so a restarted job resumes where it stopped,
and writes through ``foreachBatch`` with writes that are safe to repeat: a
micro-batch replayed after a failure leaves its tables as one run would.
"""

from rentlens.streaming.feeds import (
    late_rental_versions,
    open_rentals_per_store,
    payment_customer_totals,
    rental_current_state_stream,
    rental_store_day_counts,
    stream_table,
)
from rentlens.streaming.matches import rental_payment_matches

__all__ = [
    "late_rental_versions",
    "open_rentals_per_store",
    "payment_customer_totals",
    "rental_payment_matches",
    "rental_current_state_stream",
    "rental_store_day_counts",
    "stream_table",
]
