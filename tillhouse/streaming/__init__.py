"""Tables updated incrementally by Structured Streaming.

Data can arrive months late and must still be included, so no job uses a watermark. Each job
keeps the minimum state needed for exact results and resumes from its checkpoint.
"""
