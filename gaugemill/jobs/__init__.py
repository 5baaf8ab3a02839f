"""Batch jobs that write datasets: rollups, archive maintenance and index maintenance."""
