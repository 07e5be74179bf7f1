"""Column expressions used by the jobs.  All are native Spark expressions except the two small
Python helpers in ``payload`` (strict JSON checks) and ``html`` (markup parsing), which run inside
UDFs on the executors."""
