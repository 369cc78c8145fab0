"""Row-by-row reference implementations of the jobs, in pure Python and sharing no code with the library.

Each function is named after a job, takes ``InputTables`` and returns rows as tuples in the job's column order.
"""
