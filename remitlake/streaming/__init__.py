"""Structured Streaming jobs over the message log.

Every stream writes through ``foreachBatch`` with an idempotent step
(anti-join on ids, or a keyed merge), so a micro-batch replayed after a
failure adds nothing, and resumes from its checkpoint folder.
"""
