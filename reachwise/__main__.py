import sys

from reachwise.cli import main

sys.exit(main())
