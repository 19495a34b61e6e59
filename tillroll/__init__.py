"""tillroll: a Spark-native retail sales batch job.

Point-of-sale CSV exports land in a landing zone whose headers drift. The job
audits each file's header, quarantines what it cannot take, conforms the rest
into one typed sales fact, joins it to the customer, store and sales-team
dimensions, publishes two data marts, and pays every store-month's best seller
an incentive. A file ledger records which files each run has taken so a run can
be resumed and files are never consumed twice.

Every step is a DataFrame transformation; nothing is collected to the driver
except per-run scalars (a header width bound, row-count checks on dimensions).
"""
