"""Where data comes from: tables, file streams, topics, binary messages, polled tables, hash stores."""
