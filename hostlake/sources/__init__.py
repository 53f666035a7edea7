"""Readers for landed input, and the output tables that jobs write.

Tables never overwrite or delete files. Updates write new directories and record which ones they
supersede, so failed jobs are always safe to rerun and files never disappear during a concurrent read.
"""
