"""Incremental jobs built on Structured Streaming.

Each job processes all available data and stops. Rerunning with the same ``out_dir`` resumes from
its checkpoint. No job uses a watermark, since accounting corrections can arrive arbitrarily late.
"""
