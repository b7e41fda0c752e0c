-- First segments started in the look-back, with exit calls and collector data.
SELECT * FROM snapshots
WHERE serverStartTime >= 1773529200000 AND serverStartTime < 1773532800000 AND firstInChain
