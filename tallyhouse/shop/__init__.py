"""Web shop analytics: order feed storage layouts, lookups, reports and basket features."""
