"""remitlake: Spark jobs for multi-currency payment messages.

Messages from a money-transfer service (transactions and exchange-rate
quotes) arrive on a message log or as file exports.  The jobs land them,
validate and deduplicate them, keep day-partitioned staging tables current
with replay-safe upserts, and compute daily per-currency metrics and
company-wide turnover in a base currency.

Everything is expressed with DataFrame and Structured Streaming operations so
Catalyst and the adaptive executor choose the physical plan.
"""

__version__ = "0.1.0"
