"""DataFrame transformations for loading and reporting.

Each operator processes all series at once and reports failures as rows instead of raising, so one
bad series never blocks the others. Jobs in ``barledger.plans`` chain them and write the results.
"""
