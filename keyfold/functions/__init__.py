"""Column functions: message decoding, the split rule and rendering, UTC times, protobuf encoding."""
