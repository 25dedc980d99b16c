"""Runtime utilities for shared storage, checkpointed iteration and concurrent jobs."""
