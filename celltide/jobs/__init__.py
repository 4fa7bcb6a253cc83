"""Batch entry points. Each takes its folders, topics and tables as arguments.

``root`` is the folder that holds a deployment's store, audit state, quarantine and reports.
"""
