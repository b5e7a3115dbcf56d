"""Storage with atomic commits, so readers never see a partial write.

Data is never overwritten or deleted. Each write goes to a new folder, which a small commit record
then references. This also makes jobs safe to retry after an executor loss or a crash.
"""
