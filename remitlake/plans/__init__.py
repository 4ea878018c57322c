"""Jobs composed from operators: current state, ingest, staging loads, mart refresh."""
