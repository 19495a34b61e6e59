"""Outputs of the job: Parquet marts, partitioned marts, snapshots, database tables."""
