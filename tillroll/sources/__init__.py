"""Inputs of the job: the landing zone, the dimensions and the file ledger."""
