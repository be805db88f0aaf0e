"""Jobs: each reads named tables under a folder given by the caller, runs operators,
writes its sinks under the shared folder and returns its result as a DataFrame."""
